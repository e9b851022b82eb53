"""The bucket monitor as a restartable stream.

Polls arrive as a stream (each poll with its listing already captured in the
listing table). Every micro-batch compares each monitor's new ok listings with the
last saved snapshot, appends the change rows and the change-report rows, and saves
the latest listing and quiet-run flag of every monitor it touched. All four
outputs are write-once ledgers keyed by batch id, and a batch reads only the state
written by earlier batches, so a replayed batch reproduces exactly the rows it
wrote before and a restart resumes from the last saved snapshot.

A failed or timed-out poll is not a listing: it changes no state and reports
nothing, so a broken listing can never look like a mass deletion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators import listings as ops
from riverbed.sources.objects import poll_bucket
from riverbed.sources.tables import SCHEMAS
from riverbed.streaming.ledger import BatchLedger, run_available, start_continuous

CHANGE_SCHEMA = "poll_id BIGINT, bucket STRING, prefix STRING, key STRING, change STRING"
REPORT_SCHEMA = ("poll_id BIGINT, bucket STRING, prefix STRING, polled_at TIMESTAMP, n_added BIGINT, "
                 "n_removed BIGINT, status STRING")
STATE_SCHEMA = "bucket STRING, prefix STRING, poll_id BIGINT, polled_at TIMESTAMP, changed BOOLEAN, batch BIGINT"
SNAPSHOT_SCHEMA = "poll_id BIGINT, key STRING"


class MonitorStore:
    """The monitor's durable tables below one folder."""

    def __init__(self, spark, out_dir: str):
        self.changes = BatchLedger(spark, f"{out_dir}/changes", CHANGE_SCHEMA)
        self.reports = BatchLedger(spark, f"{out_dir}/reports", REPORT_SCHEMA)
        self.state = BatchLedger(spark, f"{out_dir}/state", STATE_SCHEMA)
        self.snapshots = BatchLedger(spark, f"{out_dir}/snapshots", SNAPSHOT_SCHEMA)

    def latest_state(self, before: int) -> DataFrame:
        """Per monitor, the last saved poll (and the batch that saved its snapshot)."""
        return (self.state.read(before=before)
                .groupBy(*ops.MONITOR)
                .agg(F.max_by(F.struct("poll_id", "polled_at", "changed", "batch"), "batch").alias("s"))
                .select(*ops.MONITOR, "s.poll_id", "s.polled_at", "s.changed", "s.batch"))


def process_polls(polls: DataFrame, listings: DataFrame, store: MonitorStore, batch_id: int) -> None:
    """Compare one micro-batch of polls with the saved snapshots and record the outcome."""
    ok = polls.where(F.col("status") == "ok").select("poll_id", "bucket", "prefix", "polled_at").cache()
    state = store.latest_state(batch_id).join(ok.select(*ops.MONITOR).distinct(), ops.MONITOR, "left_semi")
    state = state.cache()
    saved_batches = {r["batch"] for r in state.select("batch").distinct().collect()}
    saved_keys = (store.snapshots.read(batches=saved_batches)
                  .join(state.select("poll_id"), "poll_id", "left_semi"))
    seq_polls = ok.withColumn("status", F.lit("ok")).unionByName(
        state.select("poll_id", "bucket", "prefix", "polled_at", F.lit("ok").alias("status")))
    batch_listings = listings.join(ok.select("poll_id"), "poll_id", "left_semi").select("poll_id", "key")
    seq_listings = batch_listings.unionByName(saved_keys.select("poll_id", "key"))

    changes = (ops.listing_changes(seq_polls, seq_listings)
               .join(ok.select("poll_id"), "poll_id", "left_semi")).persist()
    store.changes.write(changes, batch_id)

    seq = ops.poll_sequence(seq_polls).join(ok.select("poll_id"), "poll_id", "left_semi")
    counts = ops.change_counts(seq, changes)
    w = Window.partitionBy(*ops.MONITOR).orderBy("polled_at", "poll_id")
    seeded = (counts.withColumn("changed", (F.col("n_added") + F.col("n_removed")) > 0)
              .join(state.select(*ops.MONITOR, F.col("changed").alias("saved_changed")), ops.MONITOR, "left")
              .withColumn("prev_changed", F.coalesce(F.lag("changed").over(w), "saved_changed", F.lit(True))))
    reports = (seeded.where(F.col("changed") | F.col("prev_changed"))
               .select("poll_id", "bucket", "prefix", "polled_at", "n_added", "n_removed",
                       F.when(F.col("changed"), "changed").otherwise("no_change").alias("status")))
    store.reports.write(reports, batch_id)

    flags = counts.select("poll_id", ((F.col("n_added") + F.col("n_removed")) > 0).alias("changed"))
    last = (ok.join(flags, "poll_id", "left")
            .groupBy(*ops.MONITOR)
            .agg(F.max_by(F.struct("poll_id", "polled_at", "changed"), F.struct("polled_at", "poll_id")).alias("s"))
            .select(*ops.MONITOR, "s.poll_id", "s.polled_at",
                    F.coalesce("s.changed", F.lit(True)).alias("changed"),
                    F.lit(batch_id).cast("bigint").alias("batch")))
    store.snapshots.write(batch_listings.join(last.select("poll_id"), "poll_id", "left_semi").distinct(), batch_id)
    store.state.write(last, batch_id)
    for cached in (changes, state, ok):
        cached.unpersist()


def run_monitor(polls: DataFrame, read_listings: Callable[[], DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the monitor over every poll available now; returns (changes, reports) tables.

    ``read_listings`` is called in each micro-batch, so that it finds the files of listings
    stored since the start."""
    store = MonitorStore(polls.sparkSession, out_dir)
    run_available(polls, lambda batch, batch_id: process_polls(batch, read_listings(), store, batch_id),
                  f"{out_dir}/checkpoint")
    return store.changes.read(), store.reports.read()


def start_monitor(polls: DataFrame, read_listings: Callable[[], DataFrame], out_dir: str, interval: str = "1 second"):
    """Run the monitor continuously, checking for new polls every ``interval``.

    ``read_listings`` is called in each micro-batch: a poll's listing must be stored before the
    poll. Returns (query, store): the running query and the monitor's tables, whose
    ``changes.read()`` and ``reports.read()`` show everything recorded so far.
    """
    store = MonitorStore(polls.sparkSession, out_dir)
    query = start_continuous(polls, lambda batch, batch_id: process_polls(batch, read_listings(), store, batch_id),
                             f"{out_dir}/checkpoint", interval)
    return query, store


def watch_bucket(spark: SparkSession, root: str, bucket: str, prefix: str, out_dir: str, interval: str = "1 minute"):
    """List a live bucket every ``interval`` and record what changed since the listing before.

    Returns (query, store) like ``start_monitor``. Each micro-batch is one poll with the batch's
    number as its id. A listing that fails changes nothing; the next one is compared with the
    last that succeeded. A restart with the same ``out_dir`` goes on from there.
    """
    store = MonitorStore(spark, out_dir)
    polls = BatchLedger(spark, f"{out_dir}/polls", SCHEMAS["bucket_polls"])
    listings = BatchLedger(spark, f"{out_dir}/listings", SCHEMAS["bucket_listings"])

    def poll(_: DataFrame, batch_id: int) -> None:
        # A batch that runs again must find the listing of its first run.
        if not polls.is_committed(batch_id):
            new_poll, listing = poll_bucket(spark, root, bucket, prefix, batch_id)
            if new_poll.first()["status"] == "ok":
                listings.write(listing, batch_id)
            polls.write(new_poll, batch_id)
        process_polls(polls.read(batches={batch_id}), listings.read(batches={batch_id}), store, batch_id)

    clock = spark.readStream.format("rate").load()
    return start_continuous(clock, poll, f"{out_dir}/checkpoint", interval), store
