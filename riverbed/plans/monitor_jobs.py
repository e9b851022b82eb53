"""Bucket-monitor jobs over the poll and listing exports in a folder of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.operators import listings
from riverbed.operators.graph import write_table
from riverbed.session import work_dir
from riverbed.sources.tables import read_bucket_listings, read_bucket_polls


def _inputs(spark, base_dir):
    return read_bucket_polls(spark, base_dir), read_bucket_listings(spark, base_dir)


def listing_changes(spark, base_dir):
    """Keys added to or removed from each monitored bucket between consecutive ok listings."""
    return listings.listing_changes(*_inputs(spark, base_dir))


def change_report(spark, base_dir):
    """Per poll: added and removed counts, with each quiet spell reported once."""
    return listings.change_report(*_inputs(spark, base_dir))


def writes_after_success(spark, base_dir):
    """Files written to a folder after its _SUCCESS marker declared it complete."""
    return listings.writes_after_success(*_inputs(spark, base_dir))


def bucket_snapshot(spark, base_dir, as_of=None, key_prefix: str = ""):
    """Objects each monitor held at ``as_of`` (its latest ok listing by then), under ``key_prefix``."""
    return listings.bucket_snapshot(*_inputs(spark, base_dir), as_of=as_of, key_prefix=key_prefix)


def snapshot_diff(spark, base_dir, poll_a: int, poll_b: int):
    """Keys added and removed between two given polls; fails unless both are ok polls."""
    return listings.snapshot_diff(*_inputs(spark, base_dir), poll_a, poll_b)


def object_modifications(spark, base_dir):
    """Objects overwritten in place (same key, new etag) between consecutive ok listings."""
    return listings.object_modifications(*_inputs(spark, base_dir))


def object_lifetimes(spark, base_dir):
    """First and last sighting, polls, spans of presence and presence at the end of every object."""
    return listings.object_lifetimes(*_inputs(spark, base_dir))


def bucket_growth(spark, base_dir):
    """Object count and stored bytes per ok poll with the change from the previous one."""
    return listings.bucket_growth(*_inputs(spark, base_dir))


def folder_change_counts_daily(spark, base_dir):
    """Added and removed objects per monitor, UTC day and top-level folder."""
    return listings.folder_change_counts_daily(*_inputs(spark, base_dir))


def poll_health_daily(spark, base_dir):
    """Polls, successes, failures and the longest gap between ok polls per monitor and UTC day."""
    return listings.poll_health_daily(read_bucket_polls(spark, base_dir))


def listing_anomalies(spark, base_dir, out_dir: str | None = None):
    """Write the anomalies as a quarantine table and return it as stored."""
    out = out_dir or work_dir(spark, "listing_anomalies")
    write_table(listings.listing_anomalies(*_inputs(spark, base_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def bucket_period_diff(spark, base_dir):
    """What changed in the most recently polled monitor over its whole history:
    the keys added and removed between its first and its latest ok listing."""
    polls = read_bucket_polls(spark, base_dir)
    latest = (polls.where("status = 'ok'").orderBy(F.desc("polled_at"), F.desc("poll_id"))
              .select("bucket", "prefix").first())
    if latest is None:
        raise ValueError("no ok poll to compare")
    span = (polls.where((F.col("status") == "ok") & (F.col("bucket") == latest["bucket"])
                        & (F.col("prefix") == latest["prefix"]))
            .agg(F.min(F.struct("polled_at", "poll_id")).alias("a"), F.max(F.struct("polled_at", "poll_id")).alias("b"))
            .first())
    return snapshot_diff(spark, base_dir, span["a"]["poll_id"], span["b"]["poll_id"])


def detection_lag(spark, base_dir):
    """How long after an object's last modification each monitor reports it as added."""
    return listings.detection_lag(*_inputs(spark, base_dir))


def folder_usage(spark, base_dir):
    """What fills each bucket: objects and bytes under every folder at every depth."""
    return listings.folder_usage(*_inputs(spark, base_dir))


def object_moves(spark, base_dir):
    """Moved or renamed objects: content that left some keys and turned up under others."""
    return listings.object_moves(*_inputs(spark, base_dir))
