import random
import re

import numpy as np

from riverbed.llm.substring_dedup import _order, _repeats, remove_repeated_passages
from tests.llm.rows import documents, empty, odd_rows


def brute_force(rows, window):
    """(doc_id, number of words, kept words) by comparing word sequences themselves."""
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    smallest = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            run = tuple(words[i:i + window])
            smallest[run] = min(smallest.get(run, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if smallest[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def result(spark, rows, window):
    found = remove_repeated_passages(documents(spark, rows), window)
    return sorted([(r.doc_id, r.n_words, r.kept) for r in found.collect()], key=repr)


def test_random_texts_of_few_words_match_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(60), " ".join(rnd.choice("abc") for _ in range(rnd.randrange(30)))) for _ in range(80)]
    assert result(spark, rows, 4) == brute_force(rows, 4)


def test_odd_rows_match_brute_force(spark):
    rows = [*odd_rows(), (8, "a b\x0bc d\x1fe f g"), (9, "x a b c d\x1fe f"), (10, "long " * 40)]
    assert result(spark, rows, 3) == brute_force(rows, 3)


def test_overlapping_windows_are_one_interval(spark):
    words = " ".join(map(str, range(40)))
    rows = [(1, words), (2, f"before {words} after")]
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert [(s.start, s.end) for s in found[2].removed] == [(1, 41)]
    assert found[2].kept == "before after" and found[1].n_removed == 0


def test_no_documents(spark):
    assert remove_repeated_passages(empty(spark)).count() == 0


def test_windows_that_share_the_first_hash_are_told_apart():
    # Made-up hashes: 7 belongs to two different windows, told apart by their second hash.
    hashes, checks, ids = np.array([7, 7, 7, 7, 9], np.uint64), np.array([2, 1, 1, 1, 1], np.uint64), np.array([1, 5, 3, 5, 4])
    order = _order(hashes, checks, ids)
    new, repeat = _repeats(hashes[order], checks[order], ids[order])
    assert ids[order].tolist() == [3, 5, 5, 1, 4]
    assert new.tolist() == [True, False, False, True, True] and repeat.tolist() == [False, True, False, False, False]
