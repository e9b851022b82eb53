"""Spelling variants: words one character apart, grouped under their most frequent form.

A dictionary of node pairs finds them. All words are put into a trie from the front and one from
the back, whose nodes are numbered. A word leaving out one place is a pair of integers, the node
before the place and the node behind it. Two words that share such a pair differ in that character
alone; a word that has the pair at a border between two characters is the other one without that
character. A pair belongs to at most one whole word and one word for each letter that fits in,
so groups stay small however many words there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.words import mixed
from riverbed.session import materialize

LEAST_LENGTH = 7   # characters of a word
LEAST_COUNT = 2    # occurrences of a word
FORM_FACTOR = 10   # how many times as frequent as a variant its form is
PART_WORDS = 100_000   # words that one task numbers
BUCKET_PAIRS = 500_000  # node pairs that one task matches
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NONE = np.iinfo(np.int64).max


def long_words(documents: DataFrame) -> DataFrame:
    """Each occurrence of a word of at least ``LEAST_LENGTH`` characters: (doc_id, word).

    Words are runs of letters (A to Z and U+00C0 to U+00FF) with A to Z lowered. A null text has none.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}+"), F.lit(0)))
    return documents.select("doc_id", run.alias("word")).select("doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def count_words(occurrences: DataFrame) -> DataFrame:
    """Words (``word``) long and frequent enough to compare, with their number of occurrences: (word, n)."""
    return (occurrences.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def shared_length(a: str, b: str) -> int:
    """Length of the common prefix of two words."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def trie_nodes(words: list[str], free: int, before: tuple[str, list[int]] = ("", [0]),
               after: tuple[str, list[int]] = ("", [0])) -> Iterator[list[int]]:
    """The nodes from the root to the end of each of some sorted words, new ones numbered from ``free``.

    ``before`` and ``after`` are words next to them whose nodes are known.
    """
    last, nodes = before
    for word in words:
        shared, ahead = shared_length(last, word), shared_length(word, after[0])
        known = after[1][:ahead + 1] if ahead > shared else nodes[:shared + 1]
        fresh = len(word) + 1 - len(known)
        last, nodes = word, [*known, *range(free, free + fresh)]
        free += fresh
        yield nodes


def number_nodes(words: DataFrame, name: str) -> DataFrame:
    """Trie nodes of all words in column ``name``: adds ``place``, in the order of the words, and ``nodes``.

    Tasks number the nodes of one range of words each. Only words at the start of a range can share
    nodes with other ranges; those few are numbered first, on the driver.
    """
    spark = words.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(words.count() / PART_WORDS))
    ranges = materialize(words.repartitionByRange(parts, name).withColumn("part", F.spark_partition_id()), "ranges")
    starts = [tuple(row) for row in ranges.groupBy("part").agg(F.min(name)).orderBy("part").collect()]
    border_nodes = list(trie_nodes([word for _, word in starts], 1))
    borders = {part: (word, nodes) for (part, word), nodes in zip(starts, border_nodes, strict=True)}
    following = dict(zip(borders, [*borders.values(), ("", [0])][1:], strict=False))

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        rows = rows.sort_values(name, ignore_index=True)
        nodes = trie_nodes(list(rows[name]), (part + 1) << 40, borders[part], following[part])
        return rows.assign(place=(part << 32) + np.arange(len(rows)), nodes=list(nodes)).drop(columns="part")

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in words.schema)
    return ranges.groupBy("part").applyInPandas(number, f"{schema}, place BIGINT, nodes ARRAY<BIGINT>")


def _pairs(buckets: int) -> Callable:
    """The node pairs of every word, dealt into buckets.

    ``gap`` is 0 for a pair at a border between characters. For one that leaves a character out it
    is 2, or 1 if the next character is the same, as leaving that one out makes the same word.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["word"].str.len().to_numpy()
            front = np.concatenate([x[i] for x in batch["front"] for i in (slice(None), slice(-1))])
            back = np.concatenate([x[::-1][i] for x in batch["back"] for i in (slice(None), slice(1, None))])
            letters = [np.frombuffer(word.encode("latin-1"), np.uint8) for word in batch["word"]]
            gap = np.concatenate([x for word in letters for x in (
                np.zeros(len(word) + 1, np.int8), np.append(np.where(word[1:] == word[:-1], 1, 2), 2).astype(np.int8))])
            bucket = (mixed(mixed(front.view(np.uint64)) + back.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            yield pd.DataFrame({"bucket": bucket, "front": front, "back": back, "gap": gap,
                                "id": np.repeat(batch["id"].to_numpy(), 2 * lengths + 1), "n": np.repeat(batch["n"].to_numpy(), 2 * lengths + 1)})
    return run


def _matched(pairs: pd.DataFrame) -> pd.DataFrame:
    """For each word of a bucket and pair: how many near words the pair shows, and the most frequent one."""
    pairs = pairs.iloc[np.lexsort([pairs["id"], -pairs["n"], pairs["back"], pairs["front"]])]
    front, back, gap, ids, n = (pairs[name].to_numpy() for name in ("front", "back", "gap", "id", "n"))
    new = np.r_[True, (front[1:] != front[:-1]) | (back[1:] != back[:-1])]
    starts, group, place = np.flatnonzero(new), np.cumsum(new) - 1, np.arange(len(pairs))

    def first(chosen: np.ndarray) -> np.ndarray:
        """Place of the first chosen row of each group, the most frequent word; NONE without one."""
        return np.minimum.reduceat(np.where(chosen, place, NONE), starts)

    left_out, own = gap > 0, gap == 2
    best = first(left_out)
    second = first(left_out & (place != best[group]))
    whole = first(gap == 0)
    # Words with the same gap, and the whole word without the character; for that word, all those with one more.
    replaced = np.where(left_out, np.where(place == best[group], second[group], best[group]), NONE)
    shortened = np.where(own, whole[group], NONE)
    lengthened = np.where(left_out, NONE, first(own)[group])
    near = (np.where(left_out, np.add.reduceat(left_out.astype(np.int64), starts)[group] - 1, np.add.reduceat(own.astype(np.int64), starts)[group])
            + (shortened < NONE))
    form = np.minimum(np.minimum(replaced, shortened), lengthened)
    found = form < NONE
    return pd.DataFrame({"id": ids[found], "near": near[found], "form_n": n[form[found]], "form_id": ids[form[found]]})


def near_words(words: DataFrame) -> DataFrame:
    """Number and most frequent one of all words that differ from a word by one character.

    ``words`` has (word, n), each word once. Returns (id, word, n, n_near, form_id, form_n) with ids in
    the order of the words' code points; the last two are null without near words. Of equally frequent
    near words the first in that order counts. Differing means one character inserted, deleted or replaced.
    """
    front = number_nodes(words, "word").select("word", "n", F.col("place").alias("id"), F.col("nodes").alias("front"))
    back = number_nodes(words.select(F.reverse("word").alias("turned")), "turned").select(
        F.reverse("turned").alias("word"), F.col("nodes").alias("back"))
    nodes = materialize(front.join(back, "word"), "nodes")
    total = words.agg(F.sum(2 * F.length("word") + 1)).first()[0] or 0
    found = (nodes.mapInPandas(_pairs(math.ceil(total / BUCKET_PAIRS) or 1), "bucket INT, front BIGINT, back BIGINT, gap TINYINT, id BIGINT, n BIGINT")
             .groupBy("bucket").applyInPandas(_matched, "id BIGINT, near BIGINT, form_n BIGINT, form_id BIGINT"))
    best = found.groupBy("id").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form_id")).alias("best"))
    return nodes.select("id", "word", "n").join(
        best.select("id", "n_near", F.col("best.form_id").alias("form_id"), (-F.col("best")["col1"]).alias("form_n")), "id", "left").withColumn(
        "n_near", F.coalesce("n_near", F.lit(0)))


def variants(words: DataFrame) -> DataFrame:
    """Every word with its form and the last form that following forms leads to.

    A word's form is its most frequent near word if that is at least ``FORM_FACTOR`` times as frequent.
    Returns (word, form, root, n, n_near, form_n), a row for each of the words (``word``, ``n``).
    """
    near = materialize(near_words(words), "near")
    formed = near.where(F.col("form_n") >= FORM_FACTOR * F.col("n"))
    roots = materialize(formed.select("id", F.col("form_id").alias("root_id")), "roots")
    while True:  # each round doubles the steps, and each step multiplies the frequency
        ahead = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        moved = materialize(roots.join(ahead, "root_id", "left"), "roots")
        if moved.where("next_id IS NOT NULL").isEmpty():
            break
        roots = moved.select("id", F.coalesce("next_id", "root_id").alias("root_id"))
    names = near.select(F.col("id").alias("named_id"), F.col("word").alias("name"))
    forms = (formed.select("id", "form_id", "form_n").join(roots, "id")
             .join(names.select(F.col("named_id").alias("form_id"), F.col("name").alias("form")), "form_id")
             .join(names.select(F.col("named_id").alias("root_id"), F.col("name").alias("root")), "root_id")
             .select("id", "form", "root", "form_n"))
    return near.drop("form_id", "form_n").join(forms, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
