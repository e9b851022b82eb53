"""Streaming jobs over topic records (a Kafka-shaped stream).

Every job reads the records as a stream, keeps a per-batch partial result in a
:class:`BatchLedger` and exposes the reduced table. Redeliveries are removed by
Spark's streaming deduplication on (topic, partition, offset), whose state is
versioned with each micro-batch, so a replayed batch sees exactly the state it saw
the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.payloads import decode_utf8
from riverbed.operators import topics
from riverbed.streaming.ledger import BatchLedger, run_available, start_continuous

MESSAGE_SCHEMA = "topic STRING, `partition` INT, `offset` BIGINT, message STRING"
RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                 "`timestamp` TIMESTAMP, timestampType INT")
LATEST_SCHEMA = "topic STRING, `partition` INT, key BINARY, `offset` BIGINT, value BINARY, `timestamp` TIMESTAMP"
MINUTE_SCHEMA = ("topic STRING, window_start TIMESTAMP, window_end TIMESTAMP, n_records BIGINT, "
                 "n_messages BIGINT")


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one Kafka topic by name (requires the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def _echo_partition(rows):
    for row in rows:
        print(f">>> {row.message}", flush=True)


def consume_messages(records: DataFrame, out_dir: str, topic: str = "app.messages",
                     echo: bool = True) -> DataFrame:
    """Decode a topic's payloads and hand every non-empty message to the sink.

    The sink appends each batch's messages to a ledger table and, with ``echo``,
    prints them as '>>> message' from the executors that hold them (never collected
    on the driver). Returns the delivered messages.
    """
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/messages", MESSAGE_SCHEMA)
    run_available(_messages(records, topic), _message_sink(ledger, echo), f"{out_dir}/checkpoint")
    return ledger.read()


def _messages(records: DataFrame, topic: str) -> DataFrame:
    return (records.where(F.col("topic") == topic)
            .dropDuplicates(topics.RECORD_ID)
            .select("topic", "partition", "offset", decode_utf8("value").alias("message"))
            .where(F.col("message").isNotNull() & (F.col("message") != "")))


def _message_sink(ledger: BatchLedger, echo: bool):
    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Printed first: a run that stops in between prints the batch again rather than never.
        if echo and not ledger.is_committed(batch_id):
            batch.select("message").foreachPartition(_echo_partition)
        ledger.write(batch, batch_id)
    return deliver


def start_consumer(records: DataFrame, out_dir: str, topic: str = "app.messages", echo: bool = True,
                   interval: str = "1 second"):
    """Consume ``topic`` continuously (for example from :func:`kafka_source`); returns
    (query, ledger of delivered messages)."""
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/messages", MESSAGE_SCHEMA)
    query = start_continuous(_messages(records, topic), _message_sink(ledger, echo), f"{out_dir}/checkpoint",
                             interval)
    return query, ledger


def ingest(records: DataFrame, out_dir: str) -> DataFrame:
    """Land every distinct record, all seven columns untouched, in a durable table exactly once."""
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/records", RECORD_SCHEMA)
    deduped = records.dropDuplicates(topics.RECORD_ID)
    run_available(deduped, lambda batch, batch_id: ledger.write(batch, batch_id), f"{out_dir}/checkpoint")
    return ledger.read()


def latest_by_key(records: DataFrame, out_dir: str) -> DataFrame:
    """Compacted view of the topic: latest value per (topic, partition, key), tombstones delete.

    Each batch upserts its own latest record per key (tombstones included) into the
    ledger; reading keeps the highest offset per key and drops keys whose latest
    record is a tombstone, whatever order the batches arrived in.
    """
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/upserts", LATEST_SCHEMA)
    run_available(records, lambda batch, batch_id: ledger.write(topics.latest_by_key(batch), batch_id),
                  f"{out_dir}/checkpoint")
    return compact_latest(ledger.read())


def compact_latest(upserts: DataFrame) -> DataFrame:
    """Latest upsert per key across all batches, without keys whose latest record is a tombstone."""
    return topics.latest_by_key(upserts).where(F.col("value").isNotNull())


def counts_per_minute(records: DataFrame, out_dir: str, lateness: str = "3 hours") -> DataFrame:
    """Records and non-empty messages per topic and minute, tolerating less than ``lateness``.

    Records come up to two hours late; a record exactly ``lateness`` behind would be dropped.

    Redeliveries are dropped by streaming deduplication within the watermark; each
    batch's counts go to the ledger and are summed per window when read, so a late
    record adds to its own window however late its batch is.
    """
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/counts", MINUTE_SCHEMA)
    # A value's first byte is enough to tell empty messages, so payloads stay out of the shuffle.
    slim = records.select(*topics.RECORD_ID, "timestamp", F.substring("value", 1, 1).alias("value"))
    deduped = (slim.withWatermark("timestamp", lateness)
               .dropDuplicatesWithinWatermark(topics.RECORD_ID))
    run_available(deduped, lambda batch, batch_id: ledger.write(topics.minute_counts(batch), batch_id),
                  f"{out_dir}/checkpoint")
    return (ledger.read().groupBy("topic", "window_start", "window_end")
            .agg(F.sum("n_records").cast("bigint").alias("n_records"),
                 F.sum("n_messages").cast("bigint").alias("n_messages")))


def key_sessions(records: DataFrame, out_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per (topic, key) maintained as partial sessions per batch.

    Late records form partial sessions in their own batch; stitching merges them into
    the sessions their timestamps belong to when the table is read.
    """
    ledger = BatchLedger(records.sparkSession, f"{out_dir}/partials", topics.PARTIAL_SESSION_SCHEMA)
    keyed = records.where(F.col("key").isNotNull()).dropDuplicates(topics.RECORD_ID)
    run_available(keyed, lambda batch, batch_id: ledger.write(topics.partial_sessions(batch, gap_seconds),
                                                              batch_id),
                  f"{out_dir}/checkpoint")
    return topics.stitch_sessions(ledger.read(), gap_seconds)


def alert_context(records: DataFrame, out_dir: str, alerts: str = "app.alerts", messages: str = "app.messages") -> DataFrame:
    """Every alert with the last non-empty message that its producer key sent before it.

    Each micro-batch joins its alerts with all messages so far, and its messages with the alerts before
    it, whose context they correct if they came late. Whatever the order of arrival, every pair of an
    alert and a message meets in the later one's batch; reading keeps the latest context of each alert.
    """
    spark = records.sparkSession
    seen = {name: BatchLedger(spark, f"{out_dir}/{name}", RECORD_SCHEMA) for name in ("alerts", "messages")}
    contexts = BatchLedger(spark, f"{out_dir}/contexts", topics.CONTEXT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen["alerts"].write(batch.where(F.col("topic") == alerts), batch_id)
        seen["messages"].write(batch.where((F.col("topic") == messages) & (F.length("value") > 0)), batch_id)
        new, old = ({name: ledger.read(**which) for name, ledger in seen.items()} for which in ({"batches": {batch_id}}, {"before": batch_id}))
        keys = {name: rows.select("key").distinct() for name, rows in new.items()}
        before = old["messages"].join(keys["alerts"], "key", "left_semi")
        corrected = old["alerts"].join(keys["messages"], "key", "left_semi")
        contexts.write(topics.last_before(new["alerts"], new["messages"].unionByName(before))
                       .unionByName(topics.last_before(corrected, new["messages"])), batch_id)

    run_available(records, process, f"{out_dir}/checkpoint")
    best = contexts.read().groupBy("partition", "offset").agg(F.max("context").alias("context"))
    sent = topics.distinct_records(seen["messages"].read(), "value").select(
        F.col("partition").alias("from_partition"), F.col("offset").alias("from_offset"), F.col("value").alias("message"))
    return (topics.distinct_records(seen["alerts"].read()).join(best, ["partition", "offset"], "left")
            .join(sent, (F.col("context.partition") == F.col("from_partition")) & (F.col("context.offset") == F.col("from_offset")), "left")
            .select("partition", "offset", "key", F.col("timestamp").alias("alerted_at"), F.col("value").alias("alert"),
                    F.col("context.timestamp").alias("message_at"), "message"))
