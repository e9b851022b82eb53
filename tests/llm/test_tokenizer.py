import os
import random

import pytest
from tokenizers import Tokenizer as Library

from riverbed.llm.corpus import read_corpus
from riverbed.llm.tokenizer import default_file, encode_documents
from tests.llm.rows import documents, empty, odd_rows


@pytest.fixture(scope="module")
def library():
    tokenizer = Library.from_file(default_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check(rows, library):
    for text, ids, decoded in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids == want, repr(text)[:200]
        assert decoded == library.decode(want, skip_special_tokens=False), repr(text)[:200]


def encoded(corpus):
    texts = corpus.select("doc_id", "text").collect()
    found = encode_documents(corpus, default_file()).collect()
    assert [r.doc_id for r in texts] == [r.doc_id for r in found]
    return [(t.text, r.ids, r.decoded) for t, r in zip(texts, found, strict=True)]


def test_random_texts_match_the_library(spark, library):
    rnd = random.Random(5)
    parts = ["aaaa", "Hello", "it's", "WE'LL", "İ", "Σ", "ΟΣ", "é", "é", "12", "½", "٣", "<|endoftext|>", "<|startoftext|>",
             "<|END", "!?", "...", " ", "  ", "\n", " ", "​", "\x1c", "\x85", "　", "\U0001f600", "中文", "\x00", "_", "don't", "'S", "ﬁ", "ẞ"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 15))) for _ in range(1500)]
    check(encoded(documents(spark, list(enumerate(texts)))), library)


def test_odd_rows_match_the_library(spark, library):
    check(encoded(documents(spark, odd_rows())), library)


def test_corpus_matches_the_library(spark, data_dir, library):
    check(encoded(read_corpus(spark, os.path.join(data_dir, "sf0.01"), "documents").coalesce(1)), library)


def test_no_documents(spark):
    assert encode_documents(empty(spark), default_file()).count() == 0
