"""Topic records in the shape of a Kafka source: decoding, profiling and monitoring.

A record is identified by (topic, partition, offset); redeliveries are identical
rows and count once. Per-key and per-partition jobs aggregate partially before any
shuffle, so the hot producer key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.payloads import classify_payloads, decode_utf8
from riverbed.session import materialize

RECORD_ID = ["topic", "partition", "offset"]
OFFSET_BUCKET = 1 << 16


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record with the record id and ``columns`` (all columns by default).

    Redeliveries are identical rows, so projecting first and then a plain
    ``distinct`` (a hash aggregate) removes them while reading and shuffling only the
    columns a job needs; payloads are never moved for jobs that do not use them.
    """
    if columns:
        records = records.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return records.distinct()


def topic_messages(records: DataFrame, topic: str = "app.messages") -> DataFrame:
    """Decoded, non-empty messages of one topic (whitespace, '0' and JSON kept verbatim)."""
    return (distinct_records(records.where(F.col("topic") == topic), "value")
            .select("topic", "partition", "offset", decode_utf8("value").alias("message"))
            .where(F.col("message").isNotNull() & (F.col("message") != "")))


def json_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, quarantine): records whose payload is a JSON object with a string
    'message', and every other non-null record with its raw bytes.

    Payloads are classified once and written below the shared checkpoint folder, so
    both outputs read the stored classification instead of parsing twice.
    """
    classified = classify_payloads(distinct_records(records, "key", "value").where(F.col("value").isNotNull()), repair=True)
    classified = materialize(classified, "json_messages")
    fit = (classified.where(F.col("class") == "json_message")
           .select("topic", "partition", "offset", "message"))
    quarantine = (classified.where(F.col("class") != "json_message")
                  .select("topic", "partition", "offset", "key", "value", F.col("class").alias("reason")))
    return fit, quarantine


def payload_classes(records: DataFrame) -> DataFrame:
    """Distinct records per topic and payload kind."""
    return (classify_payloads(distinct_records(records, "value"))
            .groupBy("topic", "class").agg(F.count("*").alias("n_records")))


def hot_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest non-null keys of each topic, ties by key in unsigned byte order.

    The rank filter is planned as a per-partition group limit before the window's
    shuffle, so each task forwards at most ``k`` keys per topic.
    """
    counts = (distinct_records(records.where(F.col("key").isNotNull()), "key")
              .groupBy("topic", "key").agg(F.count("*").alias("n_records")))
    w = Window.partitionBy("topic").orderBy(F.desc("n_records"), "key")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "n_records"))


HOT_KEYS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL),
counts AS (SELECT topic, key, count(*) AS n_records FROM recs GROUP BY topic, key),
ranked AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key) AS INTEGER) AS rank,
                  key, n_records FROM counts)
SELECT * FROM ranked WHERE rank <= 20
"""


def partition_offsets_summary(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("offset").alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))


PARTITION_OFFSETS_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM topic_records GROUP BY topic, "partition"
"""


def late_records(records: DataFrame, threshold_seconds: float = 60.0,
                 bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose timestamp is more than ``threshold_seconds`` behind any earlier offset.

    The running maximum is computed in two levels so no window spans a whole topic
    partition: a prefix maximum over offset buckets (one row per bucket), then a
    running maximum inside each bucket of at most ``bucket`` offsets.
    """
    recs = (distinct_records(records, "timestamp")
            .withColumn("bucket", F.floor(F.col("offset") / bucket)))
    per_bucket = recs.groupBy("topic", "partition", "bucket").agg(F.max("timestamp").alias("bucket_max"))
    wb = (Window.partitionBy("topic", "partition").orderBy("bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select("topic", "partition", "bucket", F.max("bucket_max").over(wb).alias("carry_in"))
    wr = (Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
          .rowsBetween(Window.unboundedPreceding, -1))
    with_prior = (recs.withColumn("local_max", F.max("timestamp").over(wr))
                  .join(carry, ["topic", "partition", "bucket"])
                  .withColumn("prior_max", F.greatest("local_max", "carry_in")))
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / 1e6
    return (with_prior.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


LATE_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
prior AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM recs)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM prior WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60
"""


def message_length_quantiles_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact message count and approximate length percentiles (code points) per topic.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is at
    most n / ``accuracy``, well inside the required 1% of n.
    """
    msgs = (distinct_records(records, "value").select("topic", decode_utf8("value").alias("message"))
            .where(F.col("message").isNotNull() & (F.col("message") != ""))
            .select("topic", F.char_length("message").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (msgs.groupBy("topic").agg(F.count("*").alias("n_messages"), q.alias("q"))
            .select("topic", "n_messages",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def distinct_keys_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic (bytes compared exactly)."""
    return (records.where(F.col("key").isNotNull())
            .groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("n_keys_est")))


DISTINCT_KEYS_EXACT_SQL = """
SELECT topic, count(DISTINCT key) AS n_keys_est FROM topic_records WHERE key IS NOT NULL GROUP BY topic
"""


def minute_counts(records: DataFrame) -> DataFrame:
    """Records and non-empty messages per topic and UTC minute of record time."""
    return (records.groupBy("topic", F.window("timestamp", "1 minute")["start"].alias("window_start"))
            .agg(F.count("*").alias("n_records"),
                 F.count_if(F.col("value").isNotNull() & (F.length("value") > 0)).alias("n_messages"))
            .select("topic", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                    "n_records", "n_messages"))


TOPIC_COUNTS_PER_MINUTE_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_records)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_records, count(*) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0) AS n_messages
FROM recs GROUP BY 1, 2, 3
"""


def latest_by_key(records: DataFrame) -> DataFrame:
    """Latest record (highest offset) per (topic, partition, key) including tombstones."""
    return (records.where(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key")
            .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("last"))
            .select("topic", "partition", "key", "last.offset", "last.value", "last.timestamp"))


TOPIC_LATEST_BY_KEY_SQL = """
WITH recs AS (SELECT DISTINCT * FROM topic_records WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM recs)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""


PARTIAL_SESSION_SCHEMA = "topic STRING, key BINARY, first_t BIGINT, last_t BIGINT, n BIGINT"


def partial_sessions(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of (topic, key) computed inside UTC time buckets only.

    Within a bucket a record joins the current session when it comes less than
    ``gap_seconds`` after the previous one. Bucketing bounds every window partition
    by one key's records in one bucket, so a hot key is spread over many tasks.
    Returns (topic, key, first_t, last_t, n) with times in microseconds.
    """
    gap_us = gap_seconds * 1_000_000
    ev = (events.groupBy("topic", "key", F.unix_micros("timestamp").alias("t")).agg(F.count("*").alias("n"))
          .withColumn("b", F.floor(F.col("t") / (bucket_seconds * 1_000_000))))
    w = Window.partitionBy("topic", "key", "b").orderBy("t")
    return (ev.withColumn("new", F.coalesce(F.col("t") - F.lag("t").over(w) >= gap_us, F.lit(True)))
            .withColumn("sid", F.sum(F.col("new").cast("int")).over(w))
            .groupBy("topic", "key", "b", "sid")
            .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("n").cast("bigint").alias("n"))
            .select("topic", "key", "first_t", "last_t", "n"))


def stitch_sessions(partials: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge partial sessions of the same (topic, key) that overlap or lie closer than the gap.

    Partial sessions may come from different buckets or different micro-batches and
    may overlap in time; a partial session starts a new session only when it begins
    at least ``gap_seconds`` after every earlier one has ended.
    """
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy("topic", "key").orderBy("first_t", "last_t")
    reach = F.max("last_t").over(w.rowsBetween(Window.unboundedPreceding, -1))
    merged = (partials
              .withColumn("new", F.coalesce(F.col("first_t") - reach >= gap_us, F.lit(True)))
              .withColumn("gid", F.sum(F.col("new").cast("int")).over(w))
              .groupBy("topic", "key", "gid")
              .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
                   F.sum("n").alias("n_records")))
    return merged.select(
        "topic", "key",
        F.timestamp_micros("first_t").alias("session_start"),
        F.timestamp_micros(F.col("last_t") + gap_us).alias("session_end"),
        F.col("n_records").cast("bigint").alias("n_records"))


def sessionize(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions of each (topic, key) separated by ``gap_seconds`` of silence."""
    return stitch_sessions(partial_sessions(events, gap_seconds), gap_seconds)


KEY_SESSIONS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM topic_records WHERE key IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 1800000000 THEN 1 ELSE 0 END AS new
  FROM recs WINDOW w AS (PARTITION BY topic, key ORDER BY "timestamp", "partition", "offset")),
grouped AS (SELECT *, sum(new) OVER (PARTITION BY topic, key ORDER BY "timestamp", "partition", "offset") AS sid FROM flagged)
SELECT topic, key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_records
FROM grouped GROUP BY topic, key, sid
"""


TOPIC_INGEST_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM topic_records"


CONTEXT_SCHEMA = "`partition` INT, `offset` BIGINT, context STRUCT<`timestamp`: TIMESTAMP, `partition`: INT, `offset`: BIGINT>"


def last_before(alerts: DataFrame, messages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For each alert the last message of the same key that is not later: its time, partition and offset.

    Both need key, timestamp, partition and offset. Of messages at one time, the largest (partition,
    offset) counts. Alerts without such a message have no row. Every bucket of time is searched on its
    own and then takes over the last message of the buckets before, so that a key with a
    third of all records is spread over many tasks.
    """
    when, bucket = F.col("timestamp"), F.expr(f"unix_seconds(timestamp) div {bucket_seconds}")
    message = F.struct("timestamp", "partition", "offset")
    events = (alerts.select("key", when, bucket.alias("bucket"), F.struct("partition", "offset").alias("alert"), F.lit(None).cast(
        "STRUCT<`timestamp`: TIMESTAMP, `partition`: INT, `offset`: BIGINT>").alias("message"))
        .unionByName(messages.select("key", when, bucket.alias("bucket"), F.lit(None).cast(
            "STRUCT<`partition`: INT, `offset`: BIGINT>").alias("alert"), message.alias("message"))).where("key IS NOT NULL"))
    until_now = Window.partitionBy("key", "bucket").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "bucket").agg(F.max("message").alias("last")).select("key", "bucket", F.max("last").over(earlier).alias("carried"))
    found = events.withColumn("context", F.max("message").over(until_now)).where("alert IS NOT NULL").join(carried, ["key", "bucket"])
    return (found.select("alert.partition", "alert.offset", F.coalesce("context", "carried").alias("context"))
            .where("context IS NOT NULL"))


ALERT_CONTEXT_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp", value FROM topic_records),
found AS (
  SELECT a."partition", a."offset", a.key, a."timestamp" AS alerted_at, a.value AS alert, m."timestamp" AS message_at, m.value AS message,
         row_number() OVER (PARTITION BY a."partition", a."offset"
                            ORDER BY m."timestamp" DESC NULLS LAST, m."partition" DESC, m."offset" DESC) AS place
  FROM recs a LEFT JOIN recs m ON m.topic = 'app.messages' AND octet_length(m.value) > 0 AND m.key = a.key AND m."timestamp" <= a."timestamp"
  WHERE a.topic = 'app.alerts')
SELECT "partition", "offset", key, alerted_at, alert, message_at, message FROM found WHERE place = 1
"""
