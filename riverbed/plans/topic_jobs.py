"""Batch jobs over the topic-record export in a folder of tables."""

from __future__ import annotations

from riverbed.operators import topics
from riverbed.operators.graph import write_table
from riverbed.session import work_dir
from riverbed.sources.tables import read_topic_records


def topic_json_messages(spark, base_dir, out_dir: str | None = None):
    """Parse payloads by the message schema; write misfits with raw bytes to a quarantine."""
    out = out_dir or work_dir(spark, "topic_json_messages")
    fit, quarantine = topics.json_messages(read_topic_records(spark, base_dir))
    write_table(quarantine, f"{out}/quarantine")
    return fit


def hot_keys(spark, base_dir, k: int = 20):
    """The ``k`` busiest producer keys of each topic, exposing partition skew."""
    return topics.hot_keys(read_topic_records(spark, base_dir), k)


def partition_offsets_summary(spark, base_dir):
    """Per topic partition: rows, distinct records, offset range and time range."""
    return topics.partition_offsets_summary(read_topic_records(spark, base_dir))


def late_records(spark, base_dir):
    """Records more than a minute behind an earlier offset of the same partition."""
    return topics.late_records(read_topic_records(spark, base_dir))


def message_length_quantiles_approx(spark, base_dir):
    """Message count and approximate median, 90th and 99th percentile length per topic."""
    return topics.message_length_quantiles_approx(read_topic_records(spark, base_dir))


def distinct_keys_approx(spark, base_dir):
    """Estimated number of distinct producer keys per topic (HyperLogLog++, 1% standard error)."""
    return topics.distinct_keys_approx(read_topic_records(spark, base_dir))


def payload_classes(spark, base_dir):
    """Distinct records per topic and payload kind, to validate producers before parsing."""
    return topics.payload_classes(read_topic_records(spark, base_dir))
