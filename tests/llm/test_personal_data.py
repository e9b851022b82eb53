"""All personal data here is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from riverbed.llm.personal_data import personal_data_spans
from tests.llm.rows import documents, empty, odd_rows


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def n_digits(value):
    return len(re.sub(r"\D", "", value))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= n_digits(v) <= 19 and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= n_digits(v) <= 15),
}


def brute_force(text):
    return sorted((m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def spans(spark, texts):
    rows = documents(spark, list(enumerate(texts))).select("doc_id", personal_data_spans(F.col("text")).alias("s")).collect()
    return {r.doc_id: r.s for r in rows}


def test_random_texts_match_the_plain_patterns(spark):
    rnd = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "a@b.co", "a.b@c-d.e.f@g.h",
             "+1 (555) 010-9999", "+44", "0", "7", " ", "-", ".", "+", "@", "x", "\U0001f600", "١", "\n", "(", "00000000000000"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 12))) for _ in range(1500)]
    order = {kind: i for i, kind in enumerate(PLAIN)}
    for doc_id, found in spans(spark, texts).items():
        assert [(s.start, order[s.kind], s.kind, s.end) for s in found if s.kind in order] == brute_force(texts[doc_id]), texts[doc_id]


def test_checksums_and_context(spark):
    found = spans(spark, ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789",
                          "write to a@b.co", "a@b.co"])
    assert [[s.kind for s in found[i]] for i in range(6)] == [["iban"], [], ["ssn"], [], ["email"], ["email"]]
    assert found[4][0].score > found[5][0].score


def test_long_runs_and_odd_rows(spark):
    texts = ["1" * 300_000, "a" * 300_000, "1." * 10_000 + "x", *[text for _, text in odd_rows()]]
    found = spans(spark, texts)
    assert len(found) == len(texts)
    assert not any(found[i] for i in range(3, len(texts)))


def test_no_documents(spark):
    assert empty(spark).select(personal_data_spans(F.col("text"))).count() == 0
