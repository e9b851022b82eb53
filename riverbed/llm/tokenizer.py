"""Byte-pair encoding of whole texts, merged in batches with numpy.

Reads the JSON file of a public tokenizer whose texts are composed (NFC), lower-cased and
cut into words, and whose words are merged from bytes with an end-of-word mark. The
symbols of many words lie in one flat array; each round looks up all neighbouring
pairs by binary search in the sorted merge table and merges, in every word, the pair
of lowest rank.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.words import in_chunks

NO_RANK = np.iinfo(np.int64).max
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, runs of letters, single digits, runs of other signs.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
KNOWN_WORDS = 200_000  # words whose ids a worker remembers
KNOWN_LENGTH = 64      # characters of the longest word that is remembered
CHUNK_CHARS = 1 << 20


def byte_symbols() -> list[str]:
    """The printable sign that stands for each byte: itself if it has one, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (chr(256 + i) for i in range(256))
    return [chr(b) if b in plain else next(rest) for b in range(256)]


class WordPairs:
    """Vocabulary and merge table of one tokenizer file."""

    def __init__(self, data: str):
        file = json.loads(data)
        model = file["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.tokens = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(
            *[(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], strict=True))
        keys = left * len(self.tokens) + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.known: dict[str, bytes] = {}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, packed as 32-bit numbers."""
        data = [w.encode() for w in words]
        ends = np.cumsum([len(x) for x in data])
        flat = np.frombuffer(b"".join(data), np.uint8)
        ids = self.inner[flat]
        ids[ends - 1] = self.last[flat[ends - 1]]
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        done_ids, done_owner = [], []
        while len(ids):
            pair = ids[:-1] * len(self.tokens) + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            ranks = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            ranks = np.append(ranks, NO_RANK)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            finished = best == NO_RANK
            done_ids.append(ids[finished])
            done_owner.append(owner[finished])
            chosen = (ranks == best) & ~finished
            # Of overlapping pairs (a run of one symbol) every other one is merged, from the left.
            where = np.flatnonzero(chosen)
            run = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) > 1, where, 0))
            where = where[(where - run) % 2 == 0]
            ids = ids.copy()
            ids[where] = self.made[at[where]]
            keep = ~finished
            keep[where + 1] = False
            ids, owner = ids[keep], owner[keep]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        packed = ids[order].astype(np.int32).tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        return [packed[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def split(self, text: str) -> Iterator[str]:
        """Words and special tokens of a text, in order."""
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                yield part
            elif part:
                # A capital sigma is lowered without regard to its place in the word.
                yield from WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [list(self.split(text)) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update({token: np.int32(number).tobytes() for token, number in self.special.items()})
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new), strict=True))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces, special ones included, as the file names no decoder."""
        return " ".join(self.tokens[ids]) if len(ids) else ""


@lru_cache(maxsize=1)
def _load(data: str) -> WordPairs:
    return WordPairs(data)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Token ids of every document and the text they decode to: (doc_id, ids, decoded).

    The tokenizer file ``path`` is read once on the driver and travels with the job, so executors
    need no copy. One row per input row, repeated ones too. A null text counts as empty and has no
    ids; a null id stays null.
    """
    with open(path, encoding="utf-8") as opened:
        file = documents.sparkSession.sparkContext.broadcast(opened.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = _load(file.value)
        for chunk in in_chunks(batches, "text", CHUNK_CHARS):
            ids = pairs.encode(list(chunk["text"]))
            yield pd.DataFrame({"doc_id": chunk["doc_id"], "ids": ids, "decoded": [pairs.decode(x) for x in ids]})

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encoded, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids ARRAY<INT>, decoded STRING")


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Number and digests of every document's token ids and of what they decode to."""
    return encode_documents(documents, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_file() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of every text of ``documents``."""
    return token_digests(read_corpus(spark, base_dir, "documents"), default_file())
