"""Text expressions: wiki category tags, line splitting and hidden paths.

All of them are native Spark SQL expressions, so extraction runs inside generated
code with no Python worker in the scan.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A category tag: '[[Category:' in exact case, then the shortest text (possibly
# empty) before the next ']]'. Matches are found left to right without overlap.
# '[^\n]' rather than '.' keeps U+0085, U+2028 and '\r' as ordinary characters,
# which Java's '.' would otherwise refuse.
CATEGORY_PATTERN = r"\[\[Category:([^\n]*?)\]\]"

# Line ends of file bodies: CRLF, LF or a lone CR.
LINE_BREAK_PATTERN = r"\r\n|\n|\r"


def extract_categories(value: Column | str = "value", pattern: str = CATEGORY_PATTERN) -> Column:
    """Every category tag of a line, in order of appearance, repeats kept."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract_all(c, F.lit(pattern), 1)


def python_category_extractor(pattern: str = r"\[\[Category:(.*?)\]\]"):
    """A vectorised pandas UDF applying Python's ``re.findall`` with ``pattern``.

    Python's '.' excludes only '\n', which is what the native pattern reproduces; this
    extractor is the slow path for patterns Java regular expressions cannot express.
    """
    compiled = re.compile(pattern)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def extract(values: pd.Series) -> pd.Series:
        return values.map(lambda v: compiled.findall(v) if v is not None else [])

    return extract


def split_lines(body: Column | str = "body") -> Column:
    """Lines of a text body: a final line end adds no empty line, an empty body has none."""
    c = F.col(body) if isinstance(body, str) else body
    parts = F.split(c, LINE_BREAK_PATTERN, -1)
    ends_with_break = c.rlike(r"(\r\n|\n|\r)\z")
    return (F.when(c.isNull() | (c == ""), F.array().cast("array<string>"))
            .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def count_lines(body: Column | str = "body") -> Column:
    """Number of lines of a body without materialising them (null for an unknown body)."""
    c = F.col(body) if isinstance(body, str) else body
    breaks = F.size(F.split(c, LINE_BREAK_PATTERN, -1)) - 1
    ends_with_break = c.rlike(r"(\r\n|\n|\r)\z")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.lit(0))
            .when(ends_with_break, breaks)
            .otherwise(breaks + 1)).cast("bigint")


def is_hidden_path(path: Column | str = "path") -> Column:
    """True when any '/'-separated segment of the path starts with '_' or '.'."""
    c = F.col(path) if isinstance(path, str) else path
    return c.rlike(r"(^|/)[_.]")
