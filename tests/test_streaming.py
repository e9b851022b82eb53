"""Streaming jobs: split input into files, stop part-way, restart, compare with batch results."""

import datetime as dt
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riverbed.operators import categories, landing, listings, topics
from riverbed.sources.tables import SCHEMAS, read_table, stream_table
from riverbed.streaming import monitor_stream, text_streams, topic_streams
from tests.oracle import duckdb_connection, rows_of_spark, rows_of_sql


def _split(data_dir, name, staging, parts, order_by=None, reverse=False):
    """Write table ``name`` as ``parts`` Parquet files in ``staging``, in the given row order."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    if order_by:
        table = table.sort_by([(order_by, "descending" if reverse else "ascending")])
    os.makedirs(staging, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{staging}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _release(paths, source):
    """Move staged files into the watched folder, oldest first."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        target = f"{source}/{os.path.basename(path)}"
        shutil.copy(path, target)
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.01)


def _run_in_two_steps(spark, data_dir, scratch, name, job, parts=4, order_by=None, reverse=False):
    paths = _split(f"{data_dir}/sf0.01", name, f"{scratch}/staging", parts, order_by, reverse)
    source = f"{scratch}/source"
    _release(paths[: parts // 2], source)
    job(stream_table(spark, source, name, max_files_per_trigger=1), f"{scratch}/out")
    _release(paths[parts // 2:], source)
    return job(stream_table(spark, source, name, max_files_per_trigger=1), f"{scratch}/out")


def test_ingest_survives_restart(spark, data_dir, scratch):
    got = _run_in_two_steps(spark, data_dir, scratch, "topic_records", topic_streams.ingest)
    batch = read_table(spark, f"{data_dir}/sf0.01", "topic_records").distinct()
    assert rows_of_spark(got) == rows_of_spark(batch)


def test_category_counts_survive_restart(spark, data_dir, scratch):
    got = _run_in_two_steps(spark, data_dir, scratch, "dump_lines", text_streams.running_category_counts)
    want = categories.category_counts(read_table(spark, f"{data_dir}/sf0.01", "dump_lines"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_minute_counts_with_late_batches(spark, data_dir, scratch):
    got = _run_in_two_steps(spark, data_dir, scratch, "topic_records", topic_streams.counts_per_minute)
    records = read_table(spark, f"{data_dir}/sf0.01", "topic_records").dropDuplicates(topics.RECORD_ID)
    assert rows_of_spark(got) == rows_of_spark(topics.minute_counts(records))


def test_latest_by_key_ignores_arrival_order(spark, data_dir, scratch):
    got = _run_in_two_steps(spark, data_dir, scratch, "topic_records", topic_streams.latest_by_key,
                            order_by="offset", reverse=True)
    records = read_table(spark, f"{data_dir}/sf0.01", "topic_records")
    want = topics.latest_by_key(records).where("value IS NOT NULL")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_sessions_merge_late_records(spark, data_dir, scratch):
    got = _run_in_two_steps(spark, data_dir, scratch, "topic_records", topic_streams.key_sessions,
                            order_by="timestamp", reverse=True)
    records = (read_table(spark, f"{data_dir}/sf0.01", "topic_records").where("key IS NOT NULL")
               .dropDuplicates(topics.RECORD_ID))
    assert rows_of_spark(got) == rows_of_spark(topics.sessionize(records))


def test_messages_are_delivered_once(spark, data_dir, scratch):
    def job(stream, out):
        return topic_streams.consume_messages(stream, out, "app.messages", echo=False)
    got = _run_in_two_steps(spark, data_dir, scratch, "topic_records", job)
    want = topics.topic_messages(read_table(spark, f"{data_dir}/sf0.01", "topic_records"), "app.messages")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_monitor_resumes_from_saved_snapshot(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    poll_files = _split(base, "bucket_polls", f"{scratch}/staging", 5, order_by="polled_at")
    rows = read_table(spark, base, "bucket_listings")
    source = f"{scratch}/polls"
    _release(poll_files[:2], source)
    monitor_stream.run_monitor(stream_table(spark, source, "bucket_polls", 1), lambda: rows, f"{scratch}/out")
    _release(poll_files[2:], source)
    changes, reports = monitor_stream.run_monitor(stream_table(spark, source, "bucket_polls", 1), lambda: rows,
                                                  f"{scratch}/out")
    polls = read_table(spark, base, "bucket_polls")
    assert rows_of_spark(changes) == rows_of_spark(listings.listing_changes(polls, rows))
    assert rows_of_spark(reports) == rows_of_spark(listings.change_report(polls, rows))


def test_failed_poll_is_not_a_mass_deletion(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    schema = "poll_id BIGINT, bucket STRING, prefix STRING, polled_at TIMESTAMP, status STRING"
    source = f"{scratch}/polls"
    os.makedirs(source)
    rows = spark.createDataFrame([(1, "k", 1, "e", t0), (3, "k", 1, "e", t0)],
                                 "poll_id BIGINT, key STRING, size_bytes BIGINT, etag STRING, last_modified TIMESTAMP")
    for i, status in enumerate(["ok", "error", "ok"]):
        spark.createDataFrame([(i + 1, "b", "", t0 + dt.timedelta(hours=i), status)], schema) \
            .coalesce(1).write.parquet(f"{scratch}/p{i}")
        for f in os.listdir(f"{scratch}/p{i}"):
            if f.endswith(".parquet"):
                _release([f"{scratch}/p{i}/{f}"], source)
    changes, reports = monitor_stream.run_monitor(stream_table(spark, source, "bucket_polls", 1), lambda: rows,
                                                  f"{scratch}/out")
    assert changes.count() == 0
    assert [(r.poll_id, r.status) for r in reports.collect()] == [(3, "no_change")]


def test_records_two_hours_late_count(spark, scratch):
    source = f"{scratch}/records"
    start = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    counts = None
    for offset, time_of_record in enumerate((start, start, start - dt.timedelta(hours=2))):
        (spark.createDataFrame([(None, b"m", "app.messages", 0, offset, time_of_record, 0)], topic_streams.RECORD_SCHEMA)
         .coalesce(1).write.mode("append").parquet(source))
        counts = topic_streams.counts_per_minute(stream_table(spark, source, "topic_records"), f"{scratch}/out")
    assert sorted(r.n_records for r in counts.collect()) == [1, 2]


def test_minute_counts_carry_no_payloads(spark, scratch, monkeypatch):
    # Made-up records; the last one is delivered twice.
    start = dt.datetime(2026, 3, 1, 12, 0, 59, 999_999, tzinfo=dt.timezone.utc)
    values = [None, b"", b"\x00", b"0", "\u00e9".encode() * 1000, b"long" * 1000, b"long" * 1000]
    rows = [(b"k", value, "app.messages", 0, min(offset, 5), start, 0) for offset, value in enumerate(values)]
    spark.createDataFrame(rows, topic_streams.RECORD_SCHEMA).write.parquet(f"{scratch}/records")
    records, count = stream_table(spark, f"{scratch}/records", "topic_records"), topics.minute_counts

    found = topic_streams.counts_per_minute(records, f"{scratch}/out").collect()
    minute = start.replace(second=0, microsecond=0, tzinfo=None)
    assert [tuple(r) for r in found] == [("app.messages", minute, minute + dt.timedelta(minutes=1), 6, 4)]

    # Counting by length instead of topic shows what reaches the counts of a batch.
    monkeypatch.setattr(topics, "minute_counts", lambda batch: count(batch.withColumn("topic", F.length("value").cast("string"))))
    found = topic_streams.counts_per_minute(records, f"{scratch}/lengths").collect()
    assert {r.topic: r.n_records for r in found} == {None: 1, "0": 1, "1": 4}


def test_continuous_monitor_picks_up_new_polls(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    poll_files = _split(base, "bucket_polls", f"{scratch}/staging", 3, order_by="polled_at")
    rows = read_table(spark, base, "bucket_listings")
    source, stored = f"{scratch}/polls", f"{scratch}/bucket_listings.parquet"
    captured = pq.read_table(f"{base}/bucket_listings.parquet")
    os.makedirs(stored)

    def poll(path):
        """Store the listings of some polls, then the polls."""
        ids = pq.read_table(path)["poll_id"]
        pq.write_table(captured.filter(pc.is_in(captured["poll_id"], ids)), f"{stored}/{os.path.basename(path)}")
        _release([path], source)

    poll(poll_files[0])
    query, store = monitor_stream.start_monitor(stream_table(spark, source, "bucket_polls"),
                                                lambda: read_table(spark, scratch, "bucket_listings"),
                                                f"{scratch}/out", interval="1 second")
    try:
        for path in poll_files[1:]:
            query.processAllAvailable()
            poll(path)
        query.processAllAvailable()
    finally:
        query.stop()
    polls = read_table(spark, base, "bucket_polls")
    assert rows_of_spark(store.changes.read()) == rows_of_spark(listings.listing_changes(polls, rows))


def test_live_bucket_is_listed_and_compared(spark, scratch):
    root, away = f"{scratch}/bucket", f"{scratch}/away"
    os.makedirs(root)

    def put(key):
        with open(f"{root}/{key}", "w") as f:
            f.write(key)

    def after_polls(n):
        """Wait until ``n`` more polls have ended, the one under way not counted."""
        last = query.lastProgress["batchId"] if query.lastProgress else -1
        end = time.monotonic() + 120
        while not query.lastProgress or query.lastProgress["batchId"] < last + 1 + n:
            assert query.isActive and time.monotonic() < end
            time.sleep(0.2)

    put("a")
    query, store = monitor_stream.watch_bucket(spark, root, "b", "", f"{scratch}/out", interval="1 second")
    try:
        after_polls(1)
        put("b")
        after_polls(1)
        os.rename(root, away)  # the store cannot be reached
        after_polls(1)
        os.rename(away, root)
        os.rename(f"{root}/a", f"{root}/c")
        after_polls(1)
    finally:
        query.stop()
    changes = [(r.key, r.change) for r in store.changes.read().orderBy("poll_id", "key").collect()]
    assert changes == [("b", "added"), ("a", "removed"), ("c", "added")]


def test_continuous_consumer_delivers_new_records_once(spark, data_dir, scratch):
    paths = _split(f"{data_dir}/sf0.01", "topic_records", f"{scratch}/staging", 2)
    source = f"{scratch}/source"
    _release(paths[:1], source)
    query, ledger = topic_streams.start_consumer(stream_table(spark, source, "topic_records"), f"{scratch}/out",
                                                 "app.messages", echo=False, interval="1 second")
    try:
        query.processAllAvailable()
        _release(paths[1:], source)
        query.processAllAvailable()
    finally:
        query.stop()
    want = topics.topic_messages(read_table(spark, f"{data_dir}/sf0.01", "topic_records"), "app.messages")
    assert rows_of_spark(ledger.read()) == rows_of_spark(want)


def test_alert_context_ignores_arrival_order(spark, data_dir, scratch):
    want = rows_of_sql(duckdb_connection(f"{data_dir}/sf0.01"), topics.ALERT_CONTEXT_SQL)
    for reverse in (False, True):
        found = _run_in_two_steps(spark, data_dir, f"{scratch}/{reverse}", "topic_records", topic_streams.alert_context,
                                  order_by="timestamp", reverse=reverse)
        assert rows_of_spark(found) == want


def test_alert_context_ties_and_late_messages(spark, scratch):
    # Made-up records: (topic, partition, offset, key, minute, value), a file each.
    t0 = dt.datetime(2026, 3, 1)
    rows = [("app.alerts", 0, 1, b"k", 200, b"!"), ("app.messages", 0, 5, b"k", 10, b"old"), ("app.messages", 3, 1, b"k", 200, b"tie"),
            ("app.messages", 1, 9, b"k", 200, b"smaller partition"), ("app.messages", 1, 10, b"k", 201, b"later"),
            ("app.messages", 1, 11, b"k", 199, b""), ("app.alerts", 0, 2, None, 300, b"?"), ("app.alerts", 0, 3, b"other", 300, b"?")]
    source = f"{scratch}/source"
    for number, (topic, partition, offset, key, minute, value) in enumerate(rows):
        spark.createDataFrame([(key, value, topic, partition, offset, t0 + dt.timedelta(minutes=minute), 0)], SCHEMAS["topic_records"]).coalesce(
            1).write.mode("append").parquet(source)
        if number in (1, 7):
            found = topic_streams.alert_context(stream_table(spark, source, "topic_records", 3), f"{scratch}/out")
            first = next(r for r in found.collect() if r.offset == 1)
            assert bytes(first.message) == (b"old" if number == 1 else b"tie")
    assert {r.offset: r.message for r in found.collect() if r.offset != 1} == {2: None, 3: None}


def test_folder_is_polled_at_midnights(spark, scratch):
    def at(day, hour=12):
        return dt.datetime(2026, 3, day, hour)

    events = spark.createDataFrame(
        [("in/a", "put", at(1), 1, "x"), ("in/.b", "put", at(2, 0), 0, ""), ("in/a", "delete", at(3), None, None), ("in/a", "put", at(3), 1, "x"),
         ("in/short", "put", at(3, 1), 1, "x"), ("in/short", "delete", at(3, 2), None, None), ("out", "put", at(4), 1, "x"),
         ("in/a", "put", at(5), 2, "xy"), ("in/a", "touch", at(9), 2, "xy")], SCHEMAS["landing_files"])
    polls = landing.midnight_polls(events, "b", "in/")
    assert [r.polled_at for r in polls.orderBy("poll_id").collect()] == [at(day, 0) for day in range(2, 7)]
    polls = polls.withColumn("status", F.when(F.col("polled_at") == at(4, 0), "error").otherwise("ok"))
    source = f"{scratch}/polls"
    for day in (3, 7):  # stops after the second poll and goes on later
        polls.where((F.col("polled_at") < at(day, 1)) & (F.col("polled_at") >= at(2 if day == 3 else 4, 0))).coalesce(1).write.mode("append").parquet(source)
        changes, reports = monitor_stream.run_monitor(stream_table(spark, source, "bucket_polls"), lambda: landing.midnight_listings(events, "in/"),
                                                      f"{scratch}/out")
    day = {r.poll_id: r.polled_at.day for r in polls.collect()}
    # The deletion of 3 March shows at the poll of the 5th, as the one of the 4th failed.
    assert sorted((day[r.poll_id], r.key, r.change) for r in changes.collect()) == [(5, "in/a", "removed"), (6, "in/a", "added")]
    assert sorted((day[r.poll_id], r.status) for r in reports.collect()) == [(3, "no_change"), (5, "changed"), (6, "changed")]
