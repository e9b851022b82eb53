"""Streaming jobs run over the exports of a folder of tables.

Each export is read as a stream (a folder of Parquet files, or the single file of
a table through a glob), processed micro-batch by micro-batch with exactly-once
sinks in a fresh folder below the shared checkpoint folder, and the resulting
table is returned once everything available has been consumed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riverbed.operators import landing
from riverbed.operators.graph import write_table
from riverbed.session import work_dir
from riverbed.sources.tables import read_bucket_listings, read_table, stream_table
from riverbed.streaming import landing_streams, monitor_stream, text_streams, topic_streams


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None):
    """Stream over the files of table ``name`` in ``base_dir`` (a directory or a single file)."""
    return stream_table(spark, f"{base_dir.rstrip('/')}/{{{name}.parquet}}", name, max_files)


def topic_messages(spark, base_dir, topic: str = "app.messages", echo: bool = True):
    """Stream one topic, decode payloads and deliver every non-empty message once."""
    records = table_stream(spark, base_dir, "topic_records")
    return topic_streams.consume_messages(records, work_dir(spark, "topic_messages"), topic, echo)


def topic_ingest(spark, base_dir):
    """Stream every distinct topic record into a durable table exactly once."""
    return topic_streams.ingest(table_stream(spark, base_dir, "topic_records"), work_dir(spark, "topic_ingest"))


def topic_latest_by_key(spark, base_dir):
    """Stream records into a table holding the latest value per key (tombstones delete)."""
    return topic_streams.latest_by_key(table_stream(spark, base_dir, "topic_records"),
                                       work_dir(spark, "topic_latest_by_key"))


def topic_counts_per_minute(spark, base_dir):
    """Stream per-topic, per-minute record and message counts, accepting late records."""
    return topic_streams.counts_per_minute(table_stream(spark, base_dir, "topic_records"),
                                           work_dir(spark, "topic_counts_per_minute"))


def key_sessions(spark, base_dir):
    """Stream producer-key activity sessions separated by 30 minutes of silence."""
    return topic_streams.key_sessions(table_stream(spark, base_dir, "topic_records"),
                                      work_dir(spark, "key_sessions"))


def category_counts_stream(spark, base_dir):
    """Stream running category occurrence counts while dump files keep arriving."""
    return text_streams.running_category_counts(table_stream(spark, base_dir, "dump_lines"),
                                                work_dir(spark, "category_counts_stream"))


def file_arrivals_hourly(spark, base_dir):
    """Stream admitted landing files and their lines per hour of modification time."""
    return landing_streams.admitted_per_hour(table_stream(spark, base_dir, "landing_files"),
                                             work_dir(spark, "file_arrivals_hourly"))


def landing_folder_merge(spark, base_dir):
    """Stream puts and deletes into a table mirroring the landing folder's current files."""
    return landing_streams.merge_folder(table_stream(spark, base_dir, "landing_files"),
                                        work_dir(spark, "landing_folder_merge"))


def bucket_monitor_stream(spark, base_dir):
    """Changes found by the streaming monitor (its change-report rows are kept alongside)."""
    polls = table_stream(spark, base_dir, "bucket_polls")
    changes, _ = monitor_stream.run_monitor(polls, lambda: read_bucket_listings(spark, base_dir),
                                            work_dir(spark, "bucket_monitor_stream"))
    return changes


def alert_context(spark, base_dir):
    """Stream every alert with the last message that the same producer key sent before it."""
    return topic_streams.alert_context(table_stream(spark, base_dir, "topic_records"), work_dir(spark, "alert_context"))


def live_bucket_monitor(spark, base_dir, prefix: str = "", show: bool = True):
    """Poll the landing folder as it was at every midnight and record the keys added and removed since.

    The schedule of polls is the stream; each micro-batch lists the folder anew, under ``prefix``
    only. ``show`` prints changes and the report, in which a quiet spell appears once.
    """
    out = work_dir(spark, "live_bucket_monitor")
    events = read_table(spark, base_dir, "landing_files")
    write_table(landing.midnight_polls(events, "landing", prefix), f"{out}/schedule/bucket_polls.parquet")
    polls = table_stream(spark, f"{out}/schedule", "bucket_polls")
    changes, reports = monitor_stream.run_monitor(polls, lambda: landing.midnight_listings(events, prefix), f"{out}/monitor")
    if show:
        changes.orderBy("poll_id", "change", "key").show(20)
        reports.orderBy("polled_at").show(100)
    return changes.select(F.timestamp_micros(F.col("poll_id") * landing.MICROS_PER_DAY).alias("polled_at"), "key", "change")
