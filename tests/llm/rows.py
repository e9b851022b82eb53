"""Small made-up tables for the tests of the corpus operators."""

from pyspark.sql import functions as F

# Further columns whose names operators use inside.
CLASHING = ("id", "key", "keys", "run", "home", "digest", "window", "words", "word", "label", "score", "kept", "keep_id",
            "class_id", "dropped_id", "leak_id", "target", "data", "item_id", "question", "stratum", "slice", "quality",
            "text_sha256", "start", "found", "src", "dst", "part", "n", "count", "bucket")


def documents(spark, rows):
    """A documents table of (doc_id, text) or (doc_id, text, source) rows, with clashing columns."""
    full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "web") for row in rows]
    frame = spark.createDataFrame(full, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    return frame.select("*", F.length("text").alias("n_chars"), *[F.lit("x").alias(name) for name in CLASHING])


def empty(spark):
    return documents(spark, [])


def odd_rows():
    """Null ids and texts, empty and blank texts, repeated rows, a very long text."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "one"), (None, "one"), (None, None),
            (6, "long " * 50_000), (7, "é\U0001f600 中文"), (7, "same id, another text"), (None, "without an id")]
