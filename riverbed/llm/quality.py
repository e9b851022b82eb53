"""A quality classifier: histogram gradient-boosted trees over statistics of the text.

Labels teach a bounded sample of documents; the trees are small complete arrays, so
that scoring walks all documents of a batch down all levels with numpy lookups. Only
the text goes into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.corpus import read_corpus

MAX_SAMPLE = 20_000  # labelled documents that the trees are fitted to, at most
ACCEPT = 0.3  # least score of a document that passes

# Signs whose shares of a text are features of their own.
SIGNS = "!?.,;:|*#$%&@+-=_/\\<>{}[]()\"'~^"


def text_features(data: bytes) -> np.ndarray:
    """Statistics of one UTF-8 text, all of them finite, also for an empty text."""
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    distinct = len(set(words))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    lines = data.split(b"\n")
    filled = [line.strip() for line in lines if line.strip()]
    bare = sum(word.isalpha() or word[-1:] in b".,;:!?" and word[:-1].isalpha() for word in words if word.isascii())
    ascii_words = sum(map(bytes.isascii, words))
    share = counts / size
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), lengths.mean(), lengths.std(), lengths.max(),
        distinct / n, distinct / np.sqrt(n), repeated / n, bare / max(ascii_words, 1), ascii_words / n,
        len(filled) / n, len(set(filled)) / max(len(filled), 1), max(map(len, filled), default=0) / size,
        share[65:91].sum(), share[97:123].sum(), share[48:58].sum(), share[128:].sum(),
        (share[65:91].sum() + 1e-3) / (share[97:123].sum() + 1e-3),
        -(share[share > 0] * np.log2(share[share > 0])).sum(),
        *(share[ord(sign)] for sign in SIGNS)])


@dataclass
class Trees:
    """Complete binary trees of one depth; ``feature`` and ``cut`` hold the inner nodes of each
    tree level by level, ``leaf`` the values at the bottom."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.start)
        rows = np.arange(len(features))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(features), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 64,
              rate: float = 0.1, least: int = 10, ridge: float = 1.0) -> Trees:
    """Boost logistic loss with trees split on histograms of binned features.

    Without labels of both kinds every score is their (smoothed) share.
    """
    inner = 2 ** depth - 1
    mean = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(mean / (1 - mean)))
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, features.T, strict=True)], axis=1)
    width = features.shape[1]
    offsets = np.arange(width) * bins
    total = np.full(len(labels), start)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width * bins + offsets + binned).ravel()

            def histogram(weight: np.ndarray, cell: np.ndarray = cell, count: int = count) -> np.ndarray:
                filled = np.bincount(cell, np.repeat(weight, width), count * width * bins)
                return filled.reshape(count, width, bins).cumsum(axis=2)

            left, left_curve, left_rows = map(histogram, (slope, curve, np.ones(len(labels))))
            whole, whole_curve, whole_rows = (x[:, :, -1:] for x in (left, left_curve, left_rows))
            gain = (left ** 2 / (left_curve + ridge) + (whole - left) ** 2 / (whole_curve - left_curve + ridge)
                    - whole ** 2 / (whole_curve + ridge))
            gain[(left_rows < least) | (whole_rows - left_rows < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, place in enumerate(best):
                column, at = divmod(int(place), bins)
                if gain[i, column, at] > 1e-9 and at < len(cuts[column]):
                    model.feature[tree, first + i], model.cut[tree, first + i] = column, cuts[column][at]
            node = 2 * node + 1 + (features[np.arange(len(labels)), model.feature[tree, node]] > model.cut[tree, node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        model.leaf[tree] = value
        total += value[leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def features_of(text: Column) -> Column:
    """``text_features`` of a text column."""
    @pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_features(data) for data in batch], dtype=object)

    return features(_utf8(text))


class QualityClassifier:
    """Scores texts between 0 and 1; higher means more likely of good quality."""

    def __init__(self, trees: Trees):
        self.trees = trees

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> QualityClassifier:
        """Learn ``labels`` (doc_id, quality 0 or 1) outside the held-out ids.

        At most ``max_sample`` labelled documents are used, chosen by a hash of their ids, so
        what reaches the driver is bounded. Null labels and ids are skipped; an id labelled
        twice counts with its mean, rounded.
        """
        known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                 .groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality")))
        sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample))
        rows = (documents.select("doc_id", "text").join(sample, "doc_id")
                .select("quality", features_of(F.col("text")).alias("features")).limit(2 * max_sample).toPandas())
        width = len(text_features(b""))
        features = np.stack(rows["features"]) if len(rows) else np.empty((0, width))
        return cls(fit_trees(features, rows["quality"].to_numpy(float)))

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality; a null text counts as empty."""
        trees = self.trees

        @pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                rows = [text_features(data) for data in batch]
                yield pd.Series(trees.predict(np.stack(rows)) if rows else [], dtype=float)

        return scored(_utf8(text))


def _utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from four fifths of ``labels``."""
    documents = read_corpus(spark, base_dir, "documents")
    classifier = QualityClassifier.fit(documents, read_corpus(spark, base_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), classifier.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
