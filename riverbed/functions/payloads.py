"""Message payloads: UTF-8 decoding and classification by kind.

Decoding is the native ``make_valid_utf8``, which replaces each maximal invalid
byte sequence by U+FFFD exactly like a strict UTF-8 decoder in replace mode. Null,
empty, invalid and blank payloads are classified by native expressions; only the
remaining texts go through a vectorised pandas UDF that applies a strict JSON parser,
because Spark's JSON readers accept trailing garbage and reject duplicate keys.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload kinds, in the order the first matching one is chosen.
PAYLOAD_CLASSES = ("null", "empty", "invalid_utf8", "blank", "json_message", "json_other", "text")


_PARTS = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[\]{}]|[^"\[\]{}]+|"', re.DOTALL)


def decode_utf8(value: Column | str = "value") -> Column:
    """Binary payload as text; invalid sequences become U+FFFD, null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _clean_surrogates(text: str) -> str:
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _load(text: str):
    # Numbers are not needed, and Python refuses to read very long ones.
    return json.loads(text, parse_constant=_reject_constant, parse_int=lambda _: 0, parse_float=lambda _: 0)


def _without_depth(text: str) -> str:
    """``text`` with the containers inside its outermost one checked, from the inside, and emptied."""
    levels = [[]]
    for part in _PARTS.findall(text):
        if part in ("[", "{"):
            levels.append([part])
        elif part in ("]", "}") and len(levels) > 1:
            closed = "".join(levels.pop()) + part
            if len(levels) > 1:
                _load(closed)
                closed = "[]"
            levels[-1].append(closed)
        else:
            levels[-1].append(part)
    if len(levels) > 1:
        raise ValueError("not JSON: a container is not closed")
    return "".join(levels[0])


def _json_kind(text: str) -> tuple[str, str | None]:
    try:
        try:
            doc = _load(text)
        except RecursionError:
            doc = _load(_without_depth(text))
    except ValueError:
        return "text", None
    if isinstance(doc, dict) and isinstance(doc.get("message"), str):
        message = doc["message"]
        try:
            message.encode("utf-8")
        except UnicodeEncodeError:
            message = _clean_surrogates(message)
        return "json_message", message
    return "json_other", None


@F.pandas_udf(T.StructType([T.StructField("kind", T.StringType()), T.StructField("message", T.StringType())]))
def json_kind(texts: pd.Series) -> pd.DataFrame:
    """Strict JSON check of each text: a 'message' string member, other JSON, or plain text."""
    kinds, messages = [], []
    for text in texts:
        kind, message = _json_kind(text) if text is not None else ("text", None)
        kinds.append(kind)
        messages.append(message)
    return pd.DataFrame({"kind": kinds, "message": messages})


def classify_payloads(records: DataFrame, repair: bool = False) -> DataFrame:
    """Adds ``class`` and ``message`` (the decoded 'message' string of JSON messages).

    With ``repair``, payloads with invalid bytes are decoded like :func:`decode_utf8` does, and those
    that then are JSON messages count as such.

    Trivial kinds are decided natively; only valid, non-blank texts are sent to the
    JSON check, so the Python worker sees no more rows than it has to.
    """
    raw = F.col("value").cast("string")
    invalid = ~F.is_valid_utf8(raw)
    trivial = (F.when(F.col("value").isNull(), "null")
               .when(F.length("value") == 0, "empty")
               .when(F.lit(False) if repair else invalid, "invalid_utf8")
               .when(raw.rlike(r"(?U)^\s+\z"), "blank"))
    staged = records.withColumn("class", trivial)
    decided = staged.where(F.col("class").isNotNull()).withColumn("message", F.lit(None).cast("string"))
    parsed = (staged.where(F.col("class").isNull())
              .withColumn("parsed", json_kind(decode_utf8("value")))
              .withColumn("class", F.when(invalid & (F.col("parsed.kind") != "json_message"), "invalid_utf8").otherwise(F.col("parsed.kind")))
              .withColumn("message", F.col("parsed.message"))
              .drop("parsed"))
    return decided.unionByName(parsed)
