import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riverbed.llm.corpus import read_corpus
from riverbed.llm.piece_tokenizer import Pieces, default_file, encode_documents, read_pieces, token_digests
from tests.llm.rows import documents, empty, odd_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_file())


@pytest.fixture(scope="module")
def pieces():
    return Pieces(read_pieces(default_file()))


def test_random_texts_match_the_library(library, pieces):
    rnd = random.Random(3)
    parts = [*"aabbeettth  \n\t\0▁éß中文.,-=_<>0x12/", "\U0001f600", "  ", "    ", "the", "ing", " th", "�", "́", "<s>", "<0x41>", " ⁇ "]
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(30)))
        want = library.encode(text)
        assert pieces.encode(text).tolist() == want, repr(text)
        assert pieces.decode(np.array(want, np.int32)) == library.decode(want), repr(text)


def test_random_ids_decode_like_the_library(library, pieces):
    rnd = random.Random(4)
    for _ in range(3000):
        ids = rnd.choices([*range(400), *range(3, 259)], k=rnd.randrange(12))
        assert pieces.decode(np.array(ids, np.int32)) == library.decode(ids), ids


@pytest.mark.parametrize("text", ["a" * 100_000, "thethe" * 20_000, "中" * 50_000, " " * 50_000, "\U0001f600" * 20_000])
def test_texts_without_word_borders_match_the_library(library, pieces, text):
    assert pieces.encode(text).tolist() == library.encode(text)


def test_pieces_over_word_borders_are_merged_too():
    # A made-up model: every character is a piece, and so are "a b" and "ab".
    names = ["▁", "a", "b", "a▁", "a▁b", "ab"]
    model = Pieces([("<unk>", 0.0, 2), *[(f"<0x{i:02X}>", 0.0, 6) for i in range(256)], *[(n, -float(i), 1) for i, n in enumerate(names)]])
    assert [model.texts[i] for i in model.encode("a bab")] == [" ", "a b", "ab"]


def check(corpus, library):
    texts, found = corpus.select("doc_id", "text").collect(), encode_documents(corpus, default_file()).collect()
    assert [r.doc_id for r in texts] == [r.doc_id for r in found]
    for (_, text), row in zip(texts, found, strict=True):
        want = library.encode(text or "")
        assert row.ids == want, repr(text)[:200]
        assert row.decoded == library.decode(want) == (text or "").replace("▁", " "), repr(text)[:200]


def test_odd_rows_match_the_library(spark, library):
    check(documents(spark, odd_rows()), library)


def test_corpus_matches_the_library(spark, data_dir, library):
    check(read_corpus(spark, os.path.join(data_dir, "sf0.01"), "documents").coalesce(1), library)


def test_no_documents(spark):
    assert token_digests(empty(spark), default_file()).count() == 0
