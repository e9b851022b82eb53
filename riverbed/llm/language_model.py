"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both are interpolated models of word pairs over one vocabulary, all words of the corpus. The
background counts are scaled to the size of the target's, so that both models are smoothed
alike and only what they have seen differs. A document is scored by what the other
documents say: its own words are taken out of the counts first.

The counts grow with the corpus, so no task holds them all. Documents live in homes. Each home
counts its own words and pairs and sends them packed to buckets of their hashes; a bucket adds up
what the homes sent and returns to each the totals of just its words and pairs, in the order
in which they came.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.words import BASE, in_chunks, mixed, pack, unpack, word_hashes

CHUNK_CHARS = 8 << 20
PRIOR = 8.0  # weight of the single word's chance, in occurrences
WORD = re.compile(r"\w+|[^\w\s]+")
BOUNDARY = "\n"  # stands before and behind every text
COUNTED = "bucket INT, home INT, hashes BINARY, n_all BINARY, n_target BINARY"
TOTALS = "home INT, bucket INT, n_all BINARY, n_target BINARY, vocabulary BIGINT, all_words BIGINT, target_words BIGINT"
LOSSES = "doc_id BIGINT, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE"


def model_words(text: str) -> list[str]:
    """Words and runs of other signs, in lower case."""
    return WORD.findall(text.lower())


class _Home:
    """The words and word pairs of one home's documents.

    ``owner`` is the document of each word, its closing boundary included; ``kinds`` holds, for
    words and for pairs, the distinct hashes by bucket and the place of each word's among them.
    """

    def __init__(self, documents: pd.DataFrame, buckets: int):
        hashes, lengths = [np.empty(0, np.uint64)], []
        for chunk in in_chunks(iter([documents]), "text", CHUNK_CHARS):
            words = []
            for text in chunk["text"]:
                found = model_words(text)
                words += [*found, BOUNDARY] if found else []
                lengths.append(len(found) + 1 if found else 0)
            hashes.append(word_hashes(words))
        words = np.concatenate(hashes)
        self.lengths = np.array(lengths, np.int64)
        self.owner = np.repeat(np.arange(len(lengths)), self.lengths)
        # The boundary behind a text is also the one before the next.
        before = np.concatenate([word_hashes([BOUNDARY]), words])[:len(words)]
        self.kinds = [self._distinct(keys, buckets) for keys in (words, mixed(before * BASE + words))]

    @staticmethod
    def _distinct(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys ordered by bucket, where each bucket starts, and the place of each key."""
        distinct, place = np.unique(keys, return_inverse=True)
        bucket = (distinct % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        return distinct[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), moved[place]

    def own(self, kind: int) -> np.ndarray:
        """How often the document of each word has that word or pair."""
        distinct, _, place = self.kinds[kind]
        _, inverse, counts = np.unique(self.owner * len(distinct) + place, return_inverse=True, return_counts=True)
        return counts[inverse]

    def before(self, values: np.ndarray) -> np.ndarray:
        """For each word the value of the one before it, for the first that of the text's boundary."""
        moved = np.roll(values, 1)
        filled = self.lengths > 0
        ends = np.cumsum(self.lengths)[filled]
        moved[ends - self.lengths[filled]] = values[ends - 1]
        return moved


def _in_target(documents: pd.DataFrame, target: pd.Series) -> np.ndarray:
    return documents["doc_id"].isin(target.dropna()).to_numpy(bool)


def _count(buckets: int) -> Callable:
    """Per home: its words (even buckets) and pairs (odd ones), a row for every bucket."""
    def run(documents: pd.DataFrame, target: pd.DataFrame) -> pd.DataFrame:
        home = _Home(documents, buckets)
        number = int((documents if len(documents) else target)["home"].iloc[0])
        chosen = _in_target(documents, target["target_id"])[home.owner]
        rows = []
        for kind, (hashes, starts, place) in enumerate(home.kinds):
            everything = np.bincount(place, minlength=len(hashes))
            good = np.bincount(place[chosen], minlength=len(hashes))
            rest = hashes // np.uint64(buckets)
            rows += [(2 * bucket + kind, number, pack(rest[a:b], 6), pack(everything[a:b], 6), pack(good[a:b], 6))
                     for bucket, (a, b) in enumerate(zip(starts, starts[1:], strict=False))]
        return pd.DataFrame(rows, columns=["bucket", "home", "hashes", "n_all", "n_target"])
    return run


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Per bucket: the counts of all homes added up, returned to each home in its own order."""
    hashes = [unpack(data, 6) for data in rows["hashes"]]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    ends = np.cumsum([len(x) for x in hashes])[:-1]
    out = {"home": rows["home"], "bucket": rows["bucket"]}
    sums = {}
    for name in ("n_all", "n_target"):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, np.concatenate([unpack(data, 6) for data in rows[name]]))
        out[name] = [pack(part, 6) for part in np.split(total[place], ends)]
        sums[name] = int(total.sum())
    return pd.DataFrame(out).assign(vocabulary=len(distinct), all_words=sums["n_all"], target_words=sums["n_target"])


def pair_losses(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Bits that a model spends on words, from the counts of the pair, of the word before, of the
    word and of all words."""
    chance = (word + 1) / (total + vocabulary)
    return -np.log2((pair + PRIOR * chance) / (before + PRIOR))


def _score(buckets: int) -> Callable:
    def run(documents: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        home = _Home(documents, buckets)
        chosen = _in_target(documents, totals["target_id"])[home.owner]
        totals = totals[totals["bucket"].notna()].sort_values("bucket")
        kinds = [totals[totals["bucket"] % 2 == kind] for kind in range(2)]
        vocabulary, all_words, target_words = (int(kinds[0][name].sum()) for name in ("vocabulary", "all_words", "target_words"))
        own = [home.own(kind) for kind in range(2)]
        length = home.lengths[home.owner]
        means = []
        for name, size, has_own, scale in (("n_target", target_words, chosen, 1.0),
                                           ("n_all", all_words, True, target_words / max(all_words, 1))):
            word, pair = (
                (np.concatenate([np.empty(0, np.int64), *(unpack(x, 6) for x in kinds[kind][name])])[home.kinds[kind][2]]
                 - own[kind] * has_own) * scale for kind in range(2))
            bits = pair_losses(pair, home.before(word), word, (size - length * has_own) * scale, vocabulary)
            means.append(np.bincount(home.owner, bits, len(documents)) / np.maximum(home.lengths, 1))
        return pd.DataFrame({"doc_id": documents["doc_id"].astype("Int64"), "n_tokens": np.maximum(home.lengths - 1, 0),
                             "target_loss": means[0], "background_loss": means[1]})
    return run


def cross_entropy_difference(documents: DataFrame, target: DataFrame, homes: int | None = None) -> DataFrame:
    """Score every document by how much closer it is to the documents whose id is in ``target``.

    Returns (doc_id, n_tokens, target_loss, background_loss, score), one row per input row: the
    losses are mean bits for each word, and ``score`` is the background's loss minus the
    target's, higher for texts closer to the target. Null, empty and blank texts have no
    tokens, and losses and a score of 0. Rows without an id are never part of the target.

    ``homes`` (the shuffle partitions unless given) sets into how many parts both the documents
    and the counts are divided.
    """
    homes = homes or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def home(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(homes)).cast("int").alias("home")

    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    texts = documents.select(doc_id.alias("doc_id"), text.alias("text"),
                             F.when(doc_id.isNull(), home(text)).otherwise(home(doc_id)).alias("home")).groupBy("home")
    ids = target.select(doc_id.alias("target_id")).where("target_id IS NOT NULL").distinct().select("target_id", home(F.col("target_id")))
    counted = texts.cogroup(ids.groupBy("home")).applyInPandas(_count(homes), COUNTED)
    totals = counted.groupBy("bucket").applyInPandas(_add_up, TOTALS).unionByName(ids, allowMissingColumns=True)
    return (texts.cogroup(totals.groupBy("home")).applyInPandas(_score(homes), LOSSES)
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How close every text of ``documents`` is to those labelled as good."""
    good = read_corpus(spark, base_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_corpus(spark, base_dir, "documents"), good)
