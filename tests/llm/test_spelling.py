import os
import re
from collections import Counter, defaultdict

import pytest

from riverbed.llm import spelling
from riverbed.llm.corpus import read_corpus
from riverbed.llm.spelling import count_words, long_words, variants
from tests.llm.rows import documents, empty, odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(texts):
    words = Counter()
    for _, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            words[run.translate(LOWER)] += 1
    return {word: n for word, n in words.items() if len(word) >= 7 and n >= 2}


def near(a, b):
    """Whether one insertion, deletion or replacement turns one word into another."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def compared(words):
    """All words compared with all others that have a half in common."""
    halves = defaultdict(set)
    for word in words:
        for cut in {len(word) // 2 - 1, len(word) // 2, len(word) // 2 + 1}:
            halves[0, word[:cut]].add(word)
            halves[1, word[cut:]].add(word)
    found, forms = {}, {}
    for word, n in words.items():
        cuts = {len(word) // 2 - 1, len(word) // 2, len(word) // 2 + 1}
        others = {x for cut in cuts for key in ((0, word[:cut]), (1, word[cut:])) for x in halves[key] if near(word, x)}
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        found[word] = len(others)
    rows = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, found[word], words.get(forms[word])))
    return rows


def check(spark, words):
    table = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    assert Counter(tuple(r) for r in variants(table).collect()) == Counter(compared(words))


def test_corpus_matches_comparing_words_one_by_one(spark, data_dir, monkeypatch):
    corpus = read_corpus(spark, os.path.join(data_dir, "sf0.01"), "documents")
    words = counted((r.doc_id, r.text) for r in corpus.select("doc_id", "text").collect())
    assert {r.word: r.n for r in count_words(long_words(corpus)).collect()} == words
    monkeypatch.setattr(spelling, "PART_WORDS", 500)
    monkeypatch.setattr(spelling, "BUCKET_PAIRS", 10_000)
    check(spark, words)


def test_chains_ties_and_repeated_letters(spark):
    words = {"colouring": 100_000, "coloring": 5_000, "colorin": 40, "olorin": 3, "colorinn": 2, "aaaaaaa": 50, "aaaaaaaa": 50, "aaaaaaaaa": 5,
             "baaaaaa": 50, "aaaaaab": 5, "élansélans": 20, "elansélans": 2, "ÿÿÿÿÿÿÿ": 3, "ÿÿÿÿÿÿ÷": 30, "z" * 20_000: 2, "z" * 19_999 + "y": 20}
    check(spark, words)
    # Every word with one letter of a given one replaced: the largest group there can be.
    check(spark, {"abcd" + chr(code) + "efgh": 2 + code for code in [*range(97, 123), *range(0xC0, 0x100)]} | {"abcdefgh": 2000})


@pytest.mark.parametrize("rows", [odd_rows(), [(1, "x" * 100_000 + " " + "X" * 100_000), (None, "Straßen straßen")]])
def test_odd_rows(spark, rows):
    assert {r.word: r.n for r in count_words(long_words(documents(spark, rows))).collect()} == counted(rows)


def test_no_documents(spark):
    assert variants(count_words(long_words(empty(spark)))).count() == 0
