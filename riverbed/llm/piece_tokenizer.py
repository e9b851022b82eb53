"""SentencePiece encoding of whole texts by backtracking, equal to merging symbol by symbol.

Reads the model file of a public tokenizer of the merge type (BPE) with byte fallback. Tokens are
the result of merging if, and only if, merging any two neighbours' characters anew gives just
these two tokens. So the encoder goes through a text with the longest pieces that an Aho-Corasick
automaton finds, checks each against the token before it, and falls back to shorter pieces and
then to earlier places where none fits. A field of flags, one for each place, keeps it from
entering a failed place again, so the work stays in proportion to the text.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.words import in_chunks

SPACE = "▁"           # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file
UNKNOWN_TEXT = " ⁇ "  # what the unknown token decodes to
KNOWN_RUNS = 400_000       # runs of text whose ids a worker remembers
KNOWN_LENGTH = 64          # characters of the longest run that is remembered
KNOWN_PAIRS = 1 << 18      # checked pairs of tokens that a worker remembers
CHUNK_CHARS = 1 << 20

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def read_pieces(path: str) -> list[tuple[str, float, int]]:
    """(piece, score, kind) of every token of a model file, by id."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    form, trainer = model.normalizer_spec, model.trainer_spec
    if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
            or form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix
            or {piece.type for piece in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
        raise ValueError(f"{path}: only merge-type models with byte fallback and unchanged text are supported")
    return [(piece.piece, piece.score, piece.type) for piece in model.pieces]


class Pieces:
    """Encoder and decoder for the tokens of one model."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.ids = {piece: number for number, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.scores = {piece: score for piece, score, kind in pieces if kind == NORMAL}
        self.byte_ids = np.full(256, -1, np.int32)
        self.byte_of = np.full(len(pieces), -1, np.int16)
        self.texts = np.empty(len(pieces), object)
        for number, (piece, _, kind) in enumerate(pieces):
            self.texts[number] = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(kind, piece.replace(SPACE, " "))
            if kind == BYTE:
                byte = int(piece[1:-1], 16)  # written like <0x41>
                self.byte_ids[byte], self.byte_of[number] = number, byte
        self.visible = np.array([kind != CONTROL for _, _, kind in pieces])
        self.starts_with_space = np.array([kind == NORMAL and piece.startswith(SPACE) for piece, _, kind in pieces])
        letters = {c for piece in self.ids for c in piece}
        # Characters inside longer pieces only still count as symbols of their own.
        self.symbols = set(self.ids) | letters
        self.shorter = {s: next((s[:n] for n in range(len(s) - 1, 0, -1) if s[:n] in self.symbols), "") for s in self.symbols}
        self.packed = {s: np.int32(self.ids[s]).tobytes() if s in self.ids else self._byte_tokens(s) for s in self.symbols}
        self.automaton = ahocorasick.Automaton()
        for symbol in self.symbols:
            self.automaton.add_word(symbol, len(symbol))
        self.automaton.make_automaton()
        # No piece reaches over a character that is in no piece. Where none joins letters to other signs
        # or goes on to the next word either, texts are cut there too, and each run is encoded on its own.
        signs = {c: re.escape(c) for c in sorted(letters - {SPACE})}
        kinds = ["".join(text for c, text in signs.items() if c.isalpha() == kind) for kind in (True, False)]
        if all(SPACE not in (rest := piece.lstrip(SPACE)) and len(set(map(str.isalpha, rest))) < 2 for piece in self.ids):
            self.cut = re.compile("|".join([f"{SPACE}*[{kind}]+" for kind in kinds if kind] + [f"{SPACE}+", "."]), re.DOTALL)
        else:
            self.cut = re.compile(f"[{SPACE}{''.join(kinds)}]+|.", re.DOTALL)
        self.stay_apart = lru_cache(KNOWN_PAIRS)(self._stay_apart)
        self.steps: dict[str, tuple] = {}
        self.known: dict[str, bytes] = {}

    def _byte_tokens(self, text: str) -> bytes:
        return self.byte_ids[np.frombuffer(text.encode(), np.uint8)].tobytes()

    def _merges(self, symbol: str) -> tuple[list[tuple[float, str, str]], bool]:
        """How the characters of a symbol merge, the best-scored neighbours first and the leftmost of equal
        ones: (score, first part, last part) of every step, and whether they end as this one symbol."""
        if symbol not in self.steps:
            parts, steps = list(symbol), []
            while True:
                made = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
                steps.append((-min(made)[0] if made else -np.inf, parts[0], parts[-1]))
                if not made:
                    break
                i = min(made)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.steps[symbol] = steps, len(parts) == 1
        return self.steps[symbol]

    def _stay_apart(self, one: str, two: str) -> bool:
        """Whether merging the characters of two tokens anew gives the same two (or just ``two`` after none)."""
        right, whole = self._merges(two)
        if not one or not whole:
            return whole
        left, whole = self._merges(one)
        i = j = 0
        while whole:
            # The next merge is the best of those inside either token and the one across their border.
            (in_one, _, last), (in_two, first, _) = left[i], right[j]
            across = self.scores.get(last + first, -np.inf)
            if across > in_one and across >= in_two:
                return False
            if in_one == in_two == -np.inf:
                return True
            if in_one >= in_two:
                i += 1
            else:
                j += 1
        return False

    def tokens(self, run: str) -> list[str]:
        """Tokens of a run of known characters."""
        longest = [0] * (len(run) + 1)
        for end, length in self.automaton.iter(run):
            longest[end + 1 - length] = length  # matches come by their end, so the longest is last
        stay_apart, shorter = self.stay_apart, self.shorter
        failed = bytearray(len(run) + 1)
        found, before = [""], ""
        place, token = 0, run[:longest[0]]
        while place < len(run):
            while token and (failed[place + len(token)] or not stay_apart(before, token)):
                token = shorter[token]
            if token:
                found.append(token)
                before = token
                place += len(token)
                token = run[place:place + longest[place]]
            else:
                failed[place] = 1
                token = found.pop()
                before = found[-1]
                place -= len(token)
        return found[1:]

    def _encoded(self, run: str) -> bytes:
        """Packed token ids of a run; characters without a piece become their bytes."""
        if run[0] not in self.symbols:
            return self._byte_tokens(run)
        return b"".join(map(self.packed.__getitem__, self.tokens(run)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without begin or end marks; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        runs = self.cut.findall(SPACE + text.replace(" ", SPACE))
        if len(self.known) > KNOWN_RUNS:
            self.known.clear()
        new = set(runs).difference(self.known)
        self.known.update((run, self._encoded(run)) for run in new)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, runs)), np.int32)
        for run in new:
            if len(run) > KNOWN_LENGTH:
                del self.known[run]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; bytes that are no UTF-8 become U+FFFD one by one."""
        texts = self.texts[ids]
        byte = self.byte_of[ids]
        if (byte >= 0).any():
            starts = np.flatnonzero(np.r_[True, (byte[1:] >= 0) != (byte[:-1] >= 0)])
            texts = [text for i, j in zip(starts, [*starts[1:], len(ids)], strict=True) for text in (
                [byte[i:j].astype(np.uint8).tobytes().decode("utf-8", "replace_each_byte")] if byte[i] >= 0 else texts[i:j])]
        text = "".join(texts)
        first = self.starts_with_space[ids]
        # The space that encoding put in front goes, behind control tokens too.
        return text[1:] if len(ids) and first[np.argmax(self.visible[ids])] else text


@lru_cache(maxsize=1)
def _load(pieces: tuple) -> Pieces:
    return Pieces(list(pieces))


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Token ids of every document and the text they decode to: (doc_id, ids, decoded).

    ``path`` names a model file that the driver can read; its pieces travel with the job. One row
    per input row, repeated ones too. A null text counts as empty and has no ids; a null id stays null.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(tuple(read_pieces(path)))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _load(pieces.value)
        for chunk in in_chunks(batches, "text", CHUNK_CHARS):
            ids = [model.encode(text) for text in chunk["text"]]
            yield pd.DataFrame({"doc_id": chunk["doc_id"], "ids": ids, "decoded": [model.decode(x) for x in ids]})

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encoded, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids ARRAY<INT>, decoded STRING")


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Number and digests of every document's token ids and of what they decode to."""
    return encode_documents(documents, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_file() -> str:
    """The piece tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of every text of ``documents``."""
    return token_digests(read_corpus(spark, base_dir, "documents"), default_file())
