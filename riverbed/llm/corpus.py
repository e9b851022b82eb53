"""Readers of the corpus tables, and text expressions shared by the native operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import table_path

DOUBLINGS = [1 << power for power in range(31)]


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``benchmark``) of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def running(items: Column, join: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """``finish`` of an array in which each item is joined with all items before it.

    ``join`` takes an earlier and a later result and must be associative. Results reach twice as far
    back in each step, so that long arrays take little more than linear time.
    """
    def step(items: Column, back: Column) -> Column:
        joined = F.transform(items, lambda item, at: F.when(at >= back, join(F.get(items, at - back), item)).otherwise(item))
        return F.when(back < F.size(items), joined).otherwise(items)

    return F.aggregate(F.lit(DOUBLINGS), items, step, finish)


def match_spans(text: Column, pattern: Column | str, measure: Callable[[Column], Column] = F.length, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, end, value, before).

    Spark's regular expression functions return matches without positions. Splitting at
    the same matches gives the gaps between them, so running sums of the lengths of both are
    the starts and ends (code points, end exclusive; or what else ``measure`` counts).
    ``before`` holds up to ``context`` characters of the text before the match.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = F.arrays_zip(F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("value"))

    def item(end: Column, tail: Column, one: Column) -> Column:
        return F.struct(end.alias("end"), tail.alias("tail"), *[one[name].alias(name) for name in ("size", "value", "gap")])

    def measured(step: Column) -> Column:
        size = F.coalesce(measure(step["value"]), F.lit(0))
        return F.struct((measure(step["gap"]) + size).alias("end"), _last(F.concat_ws("", step["gap"], step["value"]), context).alias("tail"),
                        size.alias("size"), step["value"].alias("value"), _last(step["gap"], context).alias("gap"))

    def join(earlier: Column, later: Column) -> Column:
        tail = F.when(F.length(later["tail"]) >= context, later["tail"]).otherwise(_last(F.concat(earlier["tail"], later["tail"]), context))
        return item(earlier["end"] + later["end"], tail, later)

    def placed(items: Column) -> Column:
        def span(one: Column, at: Column) -> Column:
            before = _last(F.concat(F.when(at > 0, F.get(items, at - 1)["tail"]).otherwise(""), one["gap"]), context)
            return F.struct((one["end"] - one["size"]).alias("start"), one["end"].alias("end"), one["value"].alias("value"), before.alias("before"))
        # The last gap has no match behind it.
        return F.filter(F.transform(items, span), lambda one: one["value"].isNotNull())

    return running(F.transform(steps, measured), join, placed)


def _last(text: Column, length: int) -> Column:
    return F.right(text, F.lit(length)) if length else F.lit("")
