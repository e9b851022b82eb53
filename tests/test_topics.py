"""Topic record jobs checked against plain-Python calculations."""

import datetime as dt
import json
from collections import Counter, defaultdict

from riverbed.functions.payloads import classify_payloads
from riverbed.operators import topics
from riverbed.sources.tables import SCHEMAS, read_topic_records

T0 = dt.datetime(2026, 3, 1)

# The characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _python_class(value):
    if value is None:
        return "null", None
    if len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if all(ch in WHITE_SPACE for ch in text):
        return "blank", None
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "text", None
    if isinstance(doc, dict) and isinstance(doc.get("message"), str):
        return "json_message", doc["message"]
    return "json_other", None


def _records(spark, data_dir):
    return read_topic_records(spark, f"{data_dir}/sf0.01")


def test_payload_classes_and_messages_match_python(spark, data_dir):
    records = _records(spark, data_dir)
    distinct = {(r.topic, r.partition, r.offset): r.value for r in records.collect()}
    want = Counter((k[0], _python_class(v)[0]) for k, v in distinct.items())
    got = Counter({(r.topic, r["class"]): r.n_records for r in topics.payload_classes(records).collect()})
    assert got == want
    fit, quarantine = topics.json_messages(records)
    repaired = {k: _python_class(v.decode("utf-8", "replace").encode()) for k, v in distinct.items() if v is not None}
    want_msgs = {k: message for k, (kind, message) in repaired.items() if kind == "json_message"}
    got_msgs = {(r.topic, r.partition, r.offset): r.message for r in fit.collect()}
    assert got_msgs == want_msgs
    nonnull = sum(1 for v in distinct.values() if v is not None)
    assert quarantine.count() == nonnull - len(want_msgs)


def test_hand_made_payloads(spark):
    # Made-up payloads covering each class, including invalid UTF-8 and U+3000 padding.
    values = [None, b"", b"\xff\xfe", " 　\t".encode(), b"0", b"[1, 2]", b'{"message": null}',
              b'{"message": "a\\u00e9"}', b' {"message": ""} ', b'{"message": "x"} trailing',
              b'{"message": "x"', b"plain text", b'{"a": 1, "message": "dup", "message": "last"}']
    df = spark.createDataFrame([(v,) for v in values], "value BINARY")
    got = {bytes(r.value) if r.value is not None else None: (r["class"], r.message)
           for r in classify_payloads(df).collect()}
    for v in values:
        assert got[v] == _python_class(v), v


def test_numbers_are_no_messages_and_invalid_bytes_are_replaced(spark):
    # Made-up payloads.
    values = [b'{"message": 5}', b'{"message": 1.5}', b'{"message": "caf\xe9"}', b'{"message": "5"}', b'\xff{"message": "x"}', b'{"n": "\xe9"}']
    rows = [(None, v, "t", 0, i, T0, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    fit, quarantine = topics.json_messages(records)
    assert {r.offset: r.message for r in fit.collect()} == {2: "caf\ufffd", 3: "5"}
    assert {r.offset: (r.reason, bytes(r.value)) for r in quarantine.collect()} == {
        0: ("json_other", values[0]), 1: ("json_other", values[1]), 4: ("invalid_utf8", values[4]), 5: ("invalid_utf8", values[5])}
    assert {r["class"]: r.n_records for r in topics.payload_classes(records).collect()} == {"json_other": 2, "invalid_utf8": 3, "json_message": 1}


def test_topic_messages_keep_whitespace_and_zero(spark):
    rows = [(None, b, "t", 0, i, T0, 0) for i, b in enumerate([None, b"", b" ", b"0", b"\xffa"])]
    rows.append(rows[3])
    df = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    got = sorted((r.offset, r.message) for r in topics.topic_messages(df, "t").collect())
    assert got == [(2, " "), (3, "0"), (4, "�a")]


def test_late_records_across_offset_buckets(spark, data_dir):
    records = _records(spark, data_dir)
    by_part = defaultdict(list)
    for r in records.dropDuplicates(["topic", "partition", "offset"]).collect():
        by_part[(r.topic, r.partition)].append((r.offset, r.timestamp))
    want = set()
    for key, recs in by_part.items():
        recs.sort()
        prior = None
        for offset, ts in recs:
            if prior is not None and (prior - ts).total_seconds() > 60:
                want.add((*key, offset))
            prior = ts if prior is None else max(prior, ts)
    got = {(r.topic, r.partition, r.offset) for r in topics.late_records(records, bucket=16).collect()}
    assert got == want


def test_sessions_match_python_with_small_buckets(spark, data_dir):
    records = _records(spark, data_dir).where("key IS NOT NULL").dropDuplicates(["topic", "partition", "offset"])
    per_key = defaultdict(list)
    for r in records.collect():
        per_key[(r.topic, bytes(r.key))].append(r.timestamp)
    want = set()
    for (topic, key), times in per_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for ts in times[1:]:
            if (ts - prev).total_seconds() < 1800:
                n += 1
            else:
                want.add((topic, key, start, n))
                start, n = ts, 1
            prev = ts
        want.add((topic, key, start, n))
    got = {(r.topic, bytes(r.key), r.session_start, r.n_records)
           for r in topics.stitch_sessions(topics.partial_sessions(records, bucket_seconds=600)).collect()}
    assert got == want


def test_quantiles_and_distinct_keys_within_bounds(spark, data_dir):
    records = _records(spark, data_dir)
    lengths = defaultdict(list)
    keys = defaultdict(set)
    for r in records.dropDuplicates(["topic", "partition", "offset"]).collect():
        if r.value is not None and len(r.value) > 0:
            lengths[r.topic].append(len(bytes(r.value).decode("utf-8", "replace")))
        if r.key is not None:
            keys[r.topic].add(bytes(r.key))
    for r in topics.message_length_quantiles_approx(records).collect():
        values = sorted(lengths[r.topic])
        n = len(values)
        assert r.n_messages == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n
    for r in topics.distinct_keys_approx(records).collect():
        assert abs(r.n_keys_est - len(keys[r.topic])) <= 0.05 * len(keys[r.topic])


def test_long_numbers_and_deep_nesting_are_json(spark):
    deep = "[" * 50_000 + "]" * 50_000
    values = {f'{{"message": "x", "n": {"7" * 5000}}}': "json_message", f'{{"a": {deep}, "message": "x"}}': "json_message",
              deep: "json_other", deep + "]": "text", "[" + deep: "text", deep[:-1] + "}": "text", f'{{"a": 1{deep}}}': "text",
              f'{{"message": "[[" , "b": {deep}}}': "json_message"}
    rows = spark.createDataFrame([(value.encode(),) for value in values], "value BINARY")
    assert {r.value.decode(): r["class"] for r in classify_payloads(rows).collect()} == values
