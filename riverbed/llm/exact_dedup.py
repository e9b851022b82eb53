"""Exact duplicates, found by merging runs of text digests up a tree.

Every document is one digest in one of ``RUNS`` runs. Rounds of grouped merges join
``FAN_IN`` neighbouring runs at a time until one is left; each keeps, for every text, the
winning document and the number of copies so far. A text that a third of the corpus
repeats therefore reaches any task as a few partial rows, never as one group of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.session import materialize

RUNS = 64
FAN_IN = 8
TEXT = ["digest", "n_bytes"]  # equal SHA-256 digests are confirmed by equal lengths


def _merge(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge ``fan_in`` neighbouring runs into one, text by text."""
    return (runs.groupBy(*TEXT, F.floor(F.col("run") / fan_in).cast("int").alias("run"))
            .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """For every document, the document of equal text that stays: the one of largest id.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per input row. A null
    text equals the empty text. Rows that repeat an id and a text are all marked as kept, and
    count towards ``group_size``. A null id loses against any other; a text whose rows all
    lack an id has a null ``keep_id``, and those rows are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(documents.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run")), "digests")
    first = _merge(rows.select(*TEXT, "run", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies")), 1)
    merged, left = first, RUNS
    while left > 1:
        merged, left = _merge(merged, FAN_IN), -(-left // FAN_IN)
    # Back down: the winner goes to each run that has the text, then to the run's rows.
    winners = (first.select(*TEXT, "run")
               .join(merged.select(*TEXT, "keep_id", F.col("copies").alias("group_size")), TEXT))
    return rows.join(winners, [*TEXT, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, one per text, with all their columns."""
    kept = (duplicate_groups(documents).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256").distinct())
    digest = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    stay = documents.join(kept, documents["doc_id"].eqNullSafe(kept["keep_id"]) & (digest == kept["text_sha256"]),
                          "left_semi")
    return stay.dropDuplicates(["doc_id", "text"])


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicate groups of ``documents``: which copy of each text to keep."""
    return duplicate_groups(read_corpus(spark, base_dir, "documents"))
