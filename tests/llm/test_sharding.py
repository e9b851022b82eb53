import random
import zlib
from collections import Counter, defaultdict

import pytest

from riverbed.llm.sharding import mixture_shards
from tests.llm.rows import documents, empty, odd_rows


def test_shards_are_equal_and_match_the_mixture(spark):
    rnd = random.Random(8)
    rows = [(i, f"text {i}", rnd.choice(["hot"] * 6 + ["b", "c", None])) for i in range(4000)]
    found = mixture_shards(documents(spark, rows), 16).collect()
    texts = {doc_id: (text, source) for doc_id, text, source in rows}
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in found:
        text, source = texts[r.doc_id]
        assert r.size == len(text.encode()) + 16 and r.text_crc32 == zlib.crc32(text.encode())
        slots[r.shard].append(r.slot)
        sources[r.shard][source] += 1
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(250)) for s in slots.values())
    for source, total in Counter(source for _, _, source in rows).items():
        assert all(abs(shard[source] - total / 16) <= 2 for shard in sources.values())


@pytest.mark.parametrize("n_rows", [1000, 8000])
def test_copies_of_a_text_share_a_shard(spark, n_rows):
    rnd = random.Random(n_rows)
    texts = [f"text {rnd.randrange(n_rows // 2)}" if i % 3 else "in a third of all rows" for i in range(n_rows)]
    rows = [(i, text, rnd.choice("aaab")) for i, text in enumerate(texts)]
    shards, sizes, sources = defaultdict(Counter), Counter(), Counter()
    for r in mixture_shards(documents(spark, rows), 20).collect():
        shards[texts[r.doc_id]][r.shard] += 1
        sizes[r.shard] += 1
        sources[r.shard] += rows[r.doc_id][2] == "b"
    assert set(sizes.values()) == {n_rows // 20}
    crowd = shards.pop("in a third of all rows")
    # A cut splits one text at most, and copies that no shard could hold are spread evenly.
    assert sum(len(found) - 1 for found in shards.values()) < 20
    assert len(crowd) == 20 and max(crowd.values()) < n_rows // 20
    # A text counts for one source, so its copies in others shift the mixture a little.
    mean = sources.total() / 20
    assert all(abs(n - mean) <= 2.5 * mean ** 0.5 for n in sources.values())


def test_another_order_of_rows_gives_the_same_shards(spark):
    rows = [(i, f"text {i % 90}", "ab"[i % 2]) for i in range(300)]
    first, second = (sorted(map(tuple, mixture_shards(documents(spark, r), 7).collect())) for r in (rows, rows[::-1]))
    assert first == second
    assert first != sorted(map(tuple, mixture_shards(documents(spark, rows), 7, seed=1).collect()))


def test_odd_rows_and_fewer_rows_than_shards(spark):
    found = mixture_shards(documents(spark, odd_rows()), 40).collect()
    assert len(found) == len(odd_rows())
    assert len({r.shard for r in found}) == len(found) and {r.slot for r in found} == {0}
    assert mixture_shards(empty(spark), 40).count() == 0
