"""How quality filters interact: what each removes in any order of application.

Every document is a mask of the filters that it fails. Per part of the corpus only the number
of documents of each mask is needed. A walk over all subsets of filters in Gray-code order
switches one filter at a time and keeps, for each mask, how many of its filters are on; masks
with none on survive. The stored survivors of all subsets give every step of every order
by subtraction.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE_RUN = r"[\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]
STEPS = ("part STRING, filter_order STRING, step INT, kept LONG, removed LONG, redundant LONG, "
         "unique_fails LONG, good_lost LONG, toxic_lost LONG, shapley LONG")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, by letter: whether it fails.

    A: under 50 words. B: under 65% of the words are different. C: over 5% capitals A to Z.
    D: any of the signs ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE_RUN), lambda word: word != "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": n_words < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of every part (``source``) by the filters they fail, A the lowest bit of ``mask``.

    Filter E fails a text that a document of smaller id has too. Returns (part, mask, documents,
    good, toxic). A null text counts as empty, a null source as the empty one. A null id is larger
    than any other, so of equal texts without ids all pass E, and so do rows that repeat an id and
    its text. A document is good or toxic if any row of ``labels`` with its id says so.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = sum(failed.cast("int") * 2 ** i for i, failed in enumerate(text_failures(text).values()))
    rows = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                            mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    # Joined on text and id together, so that copies of one text are spread like all other rows.
    firsts = first.select(F.col("digest").alias("first_digest"), "first_id", F.lit(0).alias("again"))
    judged = (rows.join(firsts, (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
              .join(marks, F.col("doc_id") == F.col("labelled_id"), "left"))
    return (judged.groupBy("part", (F.col("mask") + F.coalesce("again", F.lit(1)) * 16).cast("int").alias("mask"))
            .agg(F.count("*").alias("documents"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS[1:]]))


def surviving(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What survives each subset of filters: a row of summed ``counts`` for every subset, by its bits."""
    states = np.zeros((2 ** filters, counts.shape[1]), np.int64)
    failing = np.zeros(len(masks), np.int64)  # filters that are on and fail the mask
    left = counts.sum(axis=0)
    states[0] = left
    subset = 0
    for step in range(1, 2 ** filters):
        bit = (step & -step).bit_length() - 1
        subset ^= 1 << bit
        hit = (masks >> bit & 1).astype(bool)
        if subset >> bit & 1:
            left = left - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + counts[hit & (failing == 0)].sum(axis=0)
        states[subset] = left
    return states


def _steps(letters: str) -> Callable:
    """Every step of every order of filters for the masks of one part."""
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        masks, counts = cells["mask"].to_numpy(np.int64), cells[COUNTS].to_numpy(np.int64)
        states = surviving(masks, counts, len(letters))
        fails = [int(counts[masks >> bit & 1 == 1, 0].sum()) for bit in range(len(letters))]
        only = [int(counts[masks == 1 << bit, 0].sum()) for bit in range(len(letters))]
        rows, total = [], dict.fromkeys(letters, 0)
        for order in permutations(letters):
            subset = 0
            for step, letter in enumerate(order, 1):
                bit = letters.index(letter)
                before, subset = states[subset], subset | 1 << bit
                removed, good, toxic = (int(x) for x in before - states[subset])
                total[letter] += removed
                rows.append((cells["part"].iloc[0], "".join(order), step, int(states[subset][0]), removed,
                             fails[bit] - removed, only[bit], good, toxic))
        return pd.DataFrame([(*row, total[row[1][row[2] - 1]]) for row in rows], columns=[x.split()[0] for x in STEPS.split(", ")])
    return run


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of all 120 orders of the filters A to E, for each part of ``documents``.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley); no rows for no documents. ``redundant`` fail the step's filter but went
    earlier, ``unique_fails`` fail no other filter, and ``shapley`` sums what the step's filter
    removes over all orders. See ``failure_masks`` for nulls and repeated rows.
    """
    return failure_masks(documents, labels).groupBy("part").applyInPandas(_steps("ABCDE"), STEPS)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction of five quality filters on every source of ``documents``."""
    return audit(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
