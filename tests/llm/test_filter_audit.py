import os
import re
from collections import defaultdict
from itertools import permutations

from riverbed.llm.corpus import read_corpus
from riverbed.llm.filter_audit import audit
from tests.llm.rows import documents, empty, odd_rows

KEYS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def applied_one_by_one(docs, labels):
    """All orders, each applied to the documents themselves."""
    order_of = lambda doc_id: float("inf") if doc_id is None else doc_id
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", float("inf")), order_of(doc_id))
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text) is not None, first[text] < order_of(doc_id)), strict=True) if failed}
        parts[source or ""].append((fails, *labels.get(doc_id, (0, 0))))
    found = {}
    for part, rows in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[0]]
                left = [row for row in left if letter not in row[0]]
                shapley[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in row[0] for row in rows) - len(gone), sum(row[0] == {letter} for row in rows),
                    sum(row[1] for row in gone), sum(row[2] for row in gone)]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return found


def check(docs, labels):
    texts = [(r.doc_id, r.text, r.source) for r in docs.select("doc_id", "text", "source").collect()]
    marks = {r.doc_id: (int(r.quality == 1), int(r.toxic == 1)) for r in labels.collect()}
    found = {(r.part, r.filter_order, r.step): [r[k] for k in KEYS] for r in audit(docs, labels).collect()}
    assert found == applied_one_by_one(texts, marks)


def test_corpus_matches_filters_applied_one_by_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    check(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def test_odd_rows(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [*odd_rows(), (20, plain, "b"), (21, plain, None), (22, plain + " #", ""), (23, "A " * 60, "b"), (19, plain, "a"),
            (24, " x　y " * 60, "b")]
    labels = spark.createDataFrame([(20, 1, 0), (21, 0, 1), (4, 1, 1), (99, 1, 1), (23, None, 1)], "doc_id BIGINT, quality INT, toxic INT")
    check(documents(spark, rows), labels)


def test_no_documents(spark):
    assert audit(empty(spark), spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")).count() == 0
