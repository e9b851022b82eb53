"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Native expressions throughout. The patterns use possessive quantifiers and only start
where a run of their characters starts, which finds the same matches as the plain forms
but reads a run of a million digits or letters once instead of from every position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import match_spans, read_corpus

CONTEXT = 40  # characters before a span in which a context word counts
REPORTED = ("kind", "start", "end", "value", "score")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``gate`` is a cheap pattern without which a text cannot hold the kind; ``valid`` confirms
    a match; a match scores ``score``, raised by half the rest when one of ``words``
    stands shortly before it, and is reported from ``least`` on.
    """

    name: str
    gate: str
    pattern: str
    valid: object
    words: str
    score: float
    least: float = 0.0


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _between(low: int, high: int):
    return lambda value: F.length(_digits(value)).between(low, high)


def _mod97(value: Column) -> Column:
    """ISO 13616 check: country and check digits moved to the end, letters read as 10 to 35."""
    code = F.translate(value, " ", "")
    moved = F.concat(F.substring(code, 5, 99), F.substring(code, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        number = F.ascii(char)
        return F.when(number <= 57, (rest * 10 + number - 48) % 97).otherwise((rest * 100 + number - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char))) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# In the order in which spans that start together are listed.
KINDS = (
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True), "mail|contact|write to|reach", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9]){13,}+",
         lambda value: _between(14, 19)(value) & F.call_function("luhn_check", _digits(value)), "card|visa|credit|payment", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _between(10, 15), "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", "[A-Z]{2}[0-9]{2}",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod97, "iban|account|bank|transfer", 0.8),
    # Nine digits alone say little: reported only with a context word.
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"), "social security|ssn", 0.4, 0.6),
)


def personal_data_spans(text: Column) -> Column:
    """All confirmed spans of ``text`` as (kind, start, end, value, score), by start and kind.

    Places are code points, ends exclusive. Matches of one kind never overlap; spans of
    different kinds may. A match that its check rejects is dropped without another try
    inside it. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))

    def confirmed(order: int, kind: Kind) -> Column:
        def scored(span: Column) -> Column:
            near = F.lower(span["before"]).rlike(kind.words)
            score = F.when(near, F.lit(kind.score + (1 - kind.score) / 2)).otherwise(F.lit(kind.score))
            return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                            span["end"].alias("end"), span["value"].alias("value"), score.alias("score"))

        found = F.transform(F.filter(match_spans(text, kind.pattern, context=CONTEXT), lambda span: kind.valid(span["value"])), scored)
        none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string,score:double>>")
        return F.when(text.rlike(kind.gate), F.filter(found, lambda span: span["score"] >= kind.least)).otherwise(none)

    spans = F.array_sort(F.concat(*[confirmed(order, kind) for order, kind in enumerate(KINDS)]))
    return F.transform(spans, lambda s: F.struct(*[s[name].alias(name) for name in REPORTED]))


def listed(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = read_corpus(spark, base_dir, "documents").select("doc_id", personal_data_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
