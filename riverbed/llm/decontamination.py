"""Benchmark questions in a corpus, also with other numbers, names and units put in.

Texts become templates: numbers, names and units turn into typed slots, the rest into lower-case
words. Five-word windows of the benchmark's templates are joined by hash with windows of the
documents. Each hit lays the whole question over the document there, and counts if
enough words agree and the slots are filled consistently: equal values in the question
meet equal values in the document, and different ones different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.session import materialize

WINDOW = 5
SIMILARITY = 0.8
PIECE = 240  # words of a text searched at a time
MARKS = 1 << 17  # bytes that mark which windows the benchmark may have
BROADCAST_ROWS = 1_000_000  # windows of at most 24 bytes; beyond that Spark joins by shuffle

# A slot is a word that starts with 0 and its type; no other word starts with a digit.
NUMBER, UNIT, NAME = "0n", "0u", "0p"
UNITS = ("%|percent|kilometers?|kilometres?|meters?|metres?|centimeters?|miles?|feet|inch(?:es)?|km|cm|mm|kg|mg|ml|"
         "kilograms?|grams?|pounds?|ounces?|liters?|litres?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|degrees?")


def template_words(text: Column) -> Column:
    """Words of a text, slots as their type followed by the value (``0n12``, ``0ukm``, ``0panna``).

    A number always brings a unit slot, empty if no unit follows. A name is a capitalised
    word after a lower-case one or a comma, so not the first of a sentence.
    """
    text = F.coalesce(text, F.lit(""))
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)", f"{NAME}$1")
    # A digit inside a word stays part of no number; thousands and decimals stay in theirs.
    numbered = F.when(text.rlike("[0-9]"), F.regexp_replace(
        F.regexp_replace(named, r"(?<![0-9\p{L}])([0-9]++)(?:[.,]([0-9]++))?(?:[.,]([0-9]++))?(?: ?(" + UNITS + r")(?!\p{L})|(?!\p{L}))",
                         f" {NUMBER}$1$2$3 {UNIT}$4 "), r"(?<![\p{L}\p{N}])0(?![nup])", "o")).otherwise(named)
    return F.filter(F.split(F.lower(numbered), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shape(word: Column) -> Column:
    return F.when(word.startswith("0"), F.substring(word, 1, 2)).otherwise(word)


def _shape_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(_shape(word)))


def _windows(hashes: str) -> Column:
    """Template windows of a column of ``_shape_hashes``, as (at, window): place and hash.
    (As an expression the hashes would be computed anew for every window.)"""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(hashes, at + 1, WINDOW)).alias("window")))


def _marks(windows: DataFrame) -> Column:
    """One byte for each remainder of a window's hash, 1 where the benchmark has such a window."""
    marks = bytearray(MARKS)
    for row in windows.select(F.pmod("window", F.lit(MARKS)).cast("int").alias("mark")).distinct().toLocalIterator():
        marks[row["mark"]] = 1
    return F.lit(bytes(marks))


def _agreement(question: str, region: str) -> Column:
    """Share of the question's words found at their place in ``region``, or one place beside it.

    ``region`` starts one word before the question does.
    """
    near = [F.slice(region, 1 + i, F.size(question)).alias(f"near{i}") for i in range(3)]
    found = F.filter(F.arrays_zip(F.col(question).alias("word"), *near),
                     lambda p: _shape(p["word"]).isin(*[_shape(p[f"near{i}"]) for i in range(3)]))
    return F.size(found) / F.size(question)


def _consistent(question: Column, region: Column) -> Column:
    """True if slot values of the question and of the text at the same places map one to one."""
    pairs = F.filter(F.arrays_zip(question.alias("q"), F.slice(region, 2, F.size(question)).alias("d")),
                     lambda p: p["q"].startswith("0") & (_shape(p["q"]) == _shape(p["d"])))
    # An empty unit has no value that could vary.
    pairs = F.array_distinct(F.filter(pairs, lambda p: (F.length(p["q"]) > 2) & (F.length(p["d"]) > 2)))
    values = F.array_distinct(F.transform(pairs, lambda p: p["q"])), F.array_distinct(F.transform(pairs, lambda p: p["d"]))
    return (F.size(pairs) == F.size(values[0])) & (F.size(pairs) == F.size(values[1]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark question: (doc_id, item_id, similarity, same_values).

    One row for each pair of a document and a question of which at least ``least`` of the
    words stand in the document in their places. ``same_values`` is false if numbers, names
    or units differ. Documents and questions have windows at every word, so five agreeing
    words in a row are always found, whatever else the benchmark holds. Questions of fewer than five words match nothing,
    nor do null and empty texts. Rows that share an id, or have none, count as one document or
    question.
    """
    questions = materialize(benchmark.select("item_id", template_words(F.col("text")).alias("question"))
                            .where(F.size("question") >= WINDOW).distinct(), "questions")
    longest = questions.agg(F.max(F.size("question"))).first()[0]
    hashed = questions.select("item_id", _shape_hashes(F.col("question")).alias("hashes"))
    windows = materialize(hashed.select("item_id", F.inline(_windows("hashes"))).distinct(), "windows")
    small = windows.count() <= BROADCAST_ROWS
    # Long texts are searched in pieces, so that a hit carries its surroundings only. A piece has
    # room for a question on either side; before and behind the text, that is blanks.
    room = (longest or 0) + 2
    blanks = F.array_repeat(F.lit(""), room)
    texts = (documents.select("doc_id", template_words(F.col("text")).alias("words")).where(F.size("words") >= WINDOW)
             .select("doc_id", F.concat(blanks, "words", blanks).alias("words")))
    firsts = F.sequence(F.lit(1), F.size("words") - 2 * room, F.lit(PIECE))
    pieces = texts.select("doc_id", F.explode(F.transform(firsts, lambda at: F.slice("words", at, PIECE + 2 * room))).alias("piece"))
    # Most windows are ruled out before each of the others gets a row with its piece.
    marks = _marks(windows)
    marked = F.filter(_windows("hashes"), lambda w: F.substring(marks, F.pmod(w["window"], F.lit(MARKS)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01"))
    seeds = (pieces.withColumn("hashes", _shape_hashes(F.slice("piece", room + 1, PIECE + WINDOW - 1)))
             .select("doc_id", "piece", F.inline(marked).alias("nth", "window")))
    hits = seeds.join(F.broadcast(windows) if small else windows, "window")
    # From one word before the question to one behind it.
    region = F.slice("piece", F.col("nth") - F.col("at") + room, F.size("question") + 2)
    named = questions.withColumnRenamed("item_id", "name")
    laid = (hits.join(F.broadcast(named) if small else named, F.col("item_id").eqNullSafe(F.col("name")))
            .select("doc_id", "item_id", "question", region.alias("region")))
    scored = laid.select("doc_id", "item_id", _agreement("question", "region").alias("similarity"),
                         _consistent(F.col("question"), F.col("region")).alias("consistent"),
                         (F.size(F.array_except("question", "region")) == 0).alias("same_values"))
    return (scored.where((F.col("similarity") >= least) & (F.col("consistent") | F.col("same_values")))
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("same_values").alias("same_values")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Documents without any benchmark question, with all their columns.

    Rows without an id stay, as nothing tells a leaking one from the others.
    """
    leaks = find_leaks(documents, benchmark, least).select(F.col("doc_id").alias("leak_id")).distinct()
    return documents.join(leaks, documents["doc_id"] == leaks["leak_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The texts of ``documents`` that hold questions of ``benchmark``, one row per document."""
    leaks = find_leaks(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_set("item_id")), ",").alias("items"),
        F.max("similarity").alias("similarity"), F.max("same_values").alias("verbatim"))
