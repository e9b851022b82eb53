"""Passages repeated across documents, found by Rabin-Karp hashes of all word windows.

Every window of a document is hashed. Hashes are counted twice: a task first settles what
repeats among its own documents, so that a passage of a third of the corpus meets others
once for each task, and the rest meets in buckets of the hash. Settled repeats travel in buckets
of their document. A window is removed where a document
of smaller id has it too; overlapping windows merge into maximal intervals of words.

Between tasks windows travel packed, a row for each bucket and task. Windows are equal if two
independent hashes are, of 64 and 8 bits: of a million million different windows, about a hundred
are taken for another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.words import in_chunks, mixed, pack, unpack, window_hashes, word_hashes

WINDOW = 13
CHUNK_BYTES = 8 << 20
PACKED = "bucket INT, known BOOLEAN, hashes BINARY, checks BINARY, ids BINARY"
REPEATS = "home INT, hashes BINARY, ids BINARY"
SECOND = np.uint64(0xA0761D6478BD642F)  # tells the second hash of a word from the first


def _checks(words: np.ndarray, window: int) -> np.ndarray:
    """A second hash of each window, of 8 bits: the sum of its words' hashes, mixed anew."""
    sums = np.cumsum(np.r_[np.uint64(0), mixed(words ^ SECOND)], dtype=np.uint64)
    return mixed(sums[window:] - sums[:-window]) >> np.uint64(56)


def _order(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order of windows by hash, check and id."""
    order = np.lexsort((ids, hashes))
    same, other = np.diff(hashes[order].view(np.int64)) == 0, np.diff(checks[order].view(np.int64)) != 0
    # Different windows hardly ever share the first hash; if any do, the second one sorts them too.
    return np.lexsort((ids, checks, hashes)) if (same & other).any() else order


def _repeats(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows in that order: the first of each kind, and those that a smaller id has, once for each id."""
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])][:len(hashes)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    once = np.r_[True, ids[1:] != ids[:-1]][:len(ids)]
    return new, once & (ids > ids[first])


def _groups(keys: np.ndarray) -> Iterator[slice]:
    """Slices of equal keys in a sorted array."""
    if len(keys):
        edges = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)], strict=True):
            yield slice(start, end)


def _hash_windows(window: int, buckets: int) -> Callable:
    """Per chunk of documents: each window once with the smallest id that has it, and as
    ``known`` repeats the windows of all other documents of the chunk."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in in_chunks(batches, "data", CHUNK_BYTES):
            parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
            for doc_id, data in zip(chunk["doc_id"], chunk["data"], strict=True):
                words = word_hashes(data.split())
                own = window_hashes(words, window)
                parts.append((own, _checks(words, window), np.full(len(own), doc_id, np.int64)))
            hashes, checks, ids = map(np.concatenate, zip(*parts, strict=True))
            order = _order(hashes, checks, ids)
            hashes, checks, ids = hashes[order], checks[order], ids[order]
            new, repeat = _repeats(hashes, checks, ids)
            for known, chosen in ((False, new), (True, repeat)):
                found, check, owner = hashes[chosen], checks[chosen], ids[chosen]
                bucket = owner % buckets if known else (found % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                found, check, owner, bucket = found[order], check[order], owner[order], bucket[order]
                rows = [(int(bucket[s.start]), known, pack(found[s], 8), b"" if known else pack(check[s], 1), pack(owner[s], 8))
                        for s in _groups(bucket)]
                yield pd.DataFrame(rows, columns=["bucket", "known", "hashes", "checks", "ids"])
    return run


def _find_repeats(homes: int) -> Callable:
    """Per bucket: windows that a document of smaller id has as well, packed by the home of their document."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        def joined(part: pd.DataFrame, name: str, width: int) -> np.ndarray:
            return np.concatenate([np.empty(0, np.int64), *[unpack(x, width) for x in part[name]]])

        known = rows["known"].to_numpy(bool)
        open_, settled = rows[~known], rows[known]
        hashes, checks, ids = joined(open_, "hashes", 8), joined(open_, "checks", 1), joined(open_, "ids", 8)
        order = _order(hashes, checks, ids)
        hashes, checks, ids = hashes[order], checks[order], ids[order]
        _, repeat = _repeats(hashes, checks, ids)
        hashes = np.concatenate([hashes[repeat], joined(settled, "hashes", 8)])
        ids = np.concatenate([ids[repeat], joined(settled, "ids", 8)])
        home = ids % homes
        order = np.lexsort((ids, home))
        hashes, ids, home = hashes[order], ids[order], home[order]
        return pd.DataFrame([(int(home[s.start]), pack(hashes[s], 8), pack(ids[s], 8)) for s in _groups(home)],
                            columns=["home", "hashes", "ids"])
    return run


def _intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals of words that windows at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window) + 1
    return [(int(part[0]), int(part[-1]) + window) for part in np.split(starts, breaks)]


def _remove(window: int) -> Callable:
    def run(documents: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        none = [np.empty(0, np.int64)]
        ids = np.concatenate(none + [unpack(x, 8) for x in repeats["ids"]])
        keys = np.concatenate(none + [unpack(x, 8) for x in repeats["hashes"]]).view(np.uint64)
        order = np.argsort(ids, kind="stable")
        ids, keys = ids[order], keys[order]
        rows = []
        for doc_id, data in zip(documents["doc_id"], documents["data"], strict=True):
            words = data.split()
            spans = []
            if not pd.isna(doc_id):
                first, last = np.searchsorted(ids, [doc_id, doc_id + 1])
                if first < last:
                    found = np.isin(window_hashes(word_hashes(words), window), keys[first:last])
                    spans = _intervals(np.flatnonzero(found), window)
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            kept += words[at:]
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept),
                         [{"start": start, "end": end} for start, end in spans]))
        out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept", "removed"])
        return out.astype({"doc_id": "Int64"})
    return run


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, buckets: int | None = None) -> DataFrame:
    """Drop from every document the passages that a document of smaller id has already.

    Words are what white space (ASCII) separates. A word goes if some window of ``window``
    words over it also starts in a document of smaller id, judged on the texts as given.
    Returns (doc_id, n_words, n_removed, kept, removed): the kept words joined by single
    spaces, and the removed intervals of word places, ends exclusive.

    ``buckets`` (four for each shuffle partition unless given) sets how many windows meet in
    one task. A null text has no words. Documents without an id lose nothing and take
    nothing from others; rows that share an id never take from each other, and each loses
    what a smaller id has. Texts shorter than a window stay whole.
    """
    spark = documents.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    windows = texts.where("doc_id IS NOT NULL").mapInPandas(_hash_windows(window, buckets), PACKED)
    # A bucket sends one row to each home of documents, so there are fewer homes than buckets.
    homes = max(1, buckets // 4)
    repeats = windows.groupBy("bucket").applyInPandas(_find_repeats(homes), REPEATS)
    housed = texts.withColumn("home", F.coalesce(F.pmod("doc_id", F.lit(homes)), F.pmod(F.xxhash64("data"), F.lit(homes))).cast("int"))
    kept = housed.groupBy("home").cogroup(repeats.groupBy("home")).applyInPandas(
        _remove(window),
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    return kept.withColumn("kept", F.col("kept").cast("string"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages that earlier ones have."""
    return remove_repeated_passages(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("removed").alias("n_passages"))
