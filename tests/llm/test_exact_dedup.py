import hashlib
import random
from collections import Counter

from riverbed.llm.exact_dedup import drop_duplicates, duplicate_groups
from tests.llm.rows import documents, empty, odd_rows


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    return out


def test_groups_match_brute_force(spark):
    rnd = random.Random(6)
    rows = [*odd_rows(), *[(rnd.randrange(500), rnd.choice(["hot", "hot", f"t{rnd.randrange(60)}", "A", "a", "a "])) for _ in range(600)]]
    assert Counter(map(tuple, duplicate_groups(documents(spark, rows)).collect())) == brute_force(rows)


def test_one_row_of_each_text_stays(spark):
    kept = drop_duplicates(documents(spark, odd_rows()))
    texts = Counter(r.text or "" for r in kept.collect())
    assert texts == Counter({text or "" for _, text in odd_rows()})
    assert kept.columns == documents(spark, []).columns


def test_no_documents(spark):
    assert duplicate_groups(empty(spark)).count() == 0
    assert drop_duplicates(empty(spark)).count() == 0
