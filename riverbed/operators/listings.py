"""Bucket monitoring: compare successive listings of monitored buckets.

A monitor is a (bucket, prefix) pair. Its sequence is its polls with status
``ok`` ordered by ``polled_at`` and then ``poll_id``; failed and timed-out polls are
skipped, never read as an empty bucket. A poll's key set is the distinct keys of its
listing rows, compared as exact strings.

Consecutive listings are compared with one full outer join on (poll_id, key): every
listing row is also re-labelled with the poll that follows it, so "previous set" and
"current set" meet on the same key without any per-poll collection of keys. The
sequence itself is computed on the poll table, which holds one row per poll.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riverbed.functions.time import utc_date

MONITOR = ["bucket", "prefix"]
# Neighbouring listings are compared in spans of so many polls.
SPAN_POLLS = 128

# DuckDB building blocks for the reference SQL: the ok-poll sequence with each
# poll's predecessor, the distinct key sets, and the change rows.
SEQUENCE_CTES = """
seq AS (
  SELECT poll_id, bucket, prefix, polled_at,
         lag(poll_id) OVER (PARTITION BY bucket, prefix ORDER BY polled_at, poll_id) AS prev_id
  FROM bucket_polls WHERE status = 'ok'),
keys AS (SELECT DISTINCT l.poll_id, l.key FROM bucket_listings l WHERE l.poll_id IN (SELECT poll_id FROM seq)),
changes AS (
  SELECT s.poll_id, s.bucket, s.prefix, k.key, 'added' AS change
  FROM seq s JOIN keys k ON k.poll_id = s.poll_id
  WHERE s.prev_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keys p WHERE p.poll_id = s.prev_id AND p.key = k.key)
  UNION ALL
  SELECT s.poll_id, s.bucket, s.prefix, k.key, 'removed'
  FROM seq s JOIN keys k ON k.poll_id = s.prev_id
  WHERE NOT EXISTS (SELECT 1 FROM keys c WHERE c.poll_id = s.poll_id AND c.key = k.key))
"""


def poll_sequence(polls: DataFrame) -> DataFrame:
    """ok polls with their monitor's previous ok poll (null for the baseline)."""
    w = Window.partitionBy(*MONITOR).orderBy("polled_at", "poll_id")
    return (polls.where(F.col("status") == "ok")
            .select("poll_id", "bucket", "prefix", "polled_at",
                    F.lag("poll_id").over(w).alias("prev_poll_id"),
                    F.lag("polled_at").over(w).alias("prev_polled_at")))


def key_sets(listings: DataFrame, seq: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (poll_id, key[, extra...]) of the listings of ok polls.

    Rows of one key in one poll are identical copies, so a plain ``distinct`` (a hash
    aggregate) removes them.
    """
    return (listings.join(seq.select("poll_id"), "poll_id", "left_semi")
            .select("poll_id", "key", *extra).distinct())


def _shift_to_next(keys: DataFrame, seq: DataFrame) -> DataFrame:
    """Re-label every listing row with the poll that follows its own poll."""
    follows = seq.where(F.col("prev_poll_id").isNotNull()).select(
        F.col("prev_poll_id").alias("src_poll"), "poll_id")
    return keys.withColumnRenamed("poll_id", "src_poll").join(follows, "src_poll").drop("src_poll")


def _side_by_side(listings: DataFrame, seq: DataFrame) -> DataFrame:
    """Listing rows of ok polls, partitioned so that windows over :func:`_polls_near` need no other shuffle.

    ``nth`` is the poll's place in its monitor's sequence, and ``latest`` tells the last one. The sequence is cut
    into spans, so that a key that every poll lists doesn't gather in one task. Polls at the ends of a span are
    copied into the one beside it; the rows at ``home`` are those that have both neighbours with them.
    """
    w = Window.partitionBy(*MONITOR).orderBy("polled_at", "poll_id")
    places = seq.select("poll_id", F.first("poll_id").over(w).alias("monitor"), F.row_number().over(w).alias("nth"),
                        F.lead("poll_id").over(w).isNull().alias("latest"))
    spans = F.array_distinct(F.array(*[F.floor((F.col("nth") + n) / SPAN_POLLS) for n in (-1, 0, 1)]))
    places = (places.withColumn("span", F.explode(spans))
              .withColumn("home", F.col("span") == F.floor(F.col("nth") / SPAN_POLLS)))
    # Given a number, Spark doesn't merge partitions by size: listings compress so well that tasks would get too many rows.
    parts = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listings.join(places, "poll_id").repartition(parts, "monitor", "span", "key")


def _polls_near(first: int, last: int) -> WindowSpec:
    """The same key's rows in the polls ``first`` to ``last`` places after a row's own."""
    return Window.partitionBy("monitor", "span", "key").orderBy("nth").rangeBetween(first, last)


def _sorted_side(rows: DataFrame) -> DataFrame:
    """Listing rows as one side of a merge join.

    Listings compress so well that millions of rows can look small enough to broadcast.
    """
    return rows.hint("merge")


def listing_changes(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Keys added or removed at every ok poll after its monitor's baseline.

    Output is ordered by poll, added keys before removed keys, each ascending.
    """
    seq = poll_sequence(polls)
    keys = key_sets(listings, seq)
    later = seq.where(F.col("prev_poll_id").isNotNull())
    current = keys.join(later.select("poll_id"), "poll_id", "left_semi").withColumn("in_cur", F.lit(True))
    previous = _shift_to_next(keys, seq).withColumn("in_prev", F.lit(True))
    diff = (current.join(previous, ["poll_id", "key"], "full_outer")
            .where(F.col("in_cur").isNull() | F.col("in_prev").isNull())
            .select("poll_id", "key",
                    F.when(F.col("in_cur").isNotNull(), "added").otherwise("removed").alias("change")))
    return (diff.join(later.select("poll_id", "bucket", "prefix"), "poll_id")
            .select("poll_id", "bucket", "prefix", "key", "change")
            .orderBy("poll_id", "change", "key"))


LISTING_CHANGES_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT poll_id, bucket, prefix, key, change FROM changes ORDER BY poll_id, change, key
"""


def change_counts(seq: DataFrame, changes: DataFrame) -> DataFrame:
    """(poll_id, n_added, n_removed) for every ok poll after a baseline, zeros included."""
    counts = changes.groupBy("poll_id").agg(
        F.count_if(F.col("change") == "added").alias("n_added"),
        F.count_if(F.col("change") == "removed").alias("n_removed"))
    return (seq.where(F.col("prev_poll_id").isNotNull())
            .join(counts, "poll_id", "left")
            .select("poll_id", "bucket", "prefix", "polled_at",
                    F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
                    F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed")))


def suppress_quiet(counts: DataFrame) -> DataFrame:
    """Keep changed polls and the first poll of every quiet run (the baseline counts as changed)."""
    w = Window.partitionBy(*MONITOR).orderBy("polled_at", "poll_id")
    changed = (F.col("n_added") + F.col("n_removed")) > 0
    flagged = counts.withColumn("changed", changed)
    return (flagged.withColumn("prev_changed", F.lag("changed", 1, True).over(w))
            .where(F.col("changed") | F.col("prev_changed"))
            .select("poll_id", "bucket", "prefix", "polled_at", "n_added", "n_removed",
                    F.when(F.col("changed"), "changed").otherwise("no_change").alias("status")))


def change_report(polls: DataFrame, listings: DataFrame) -> DataFrame:
    seq = poll_sequence(polls)
    changes = listing_changes(polls, listings)
    return suppress_quiet(change_counts(seq, changes)).orderBy("poll_id")


CHANGE_REPORT_SQL = f"""
WITH {SEQUENCE_CTES},
counts AS (
  SELECT s.poll_id, s.bucket, s.prefix, s.polled_at,
         count(CASE WHEN c.change = 'added' THEN 1 END) AS n_added,
         count(CASE WHEN c.change = 'removed' THEN 1 END) AS n_removed
  FROM seq s LEFT JOIN changes c ON c.poll_id = s.poll_id
  WHERE s.prev_id IS NOT NULL GROUP BY s.poll_id, s.bucket, s.prefix, s.polled_at),
flagged AS (
  SELECT *, n_added + n_removed > 0 AS changed,
         lag(n_added + n_removed > 0, 1, true) OVER (PARTITION BY bucket, prefix ORDER BY polled_at, poll_id) AS prev_changed
  FROM counts)
SELECT poll_id, bucket, prefix, polled_at, n_added, n_removed,
       CASE WHEN changed THEN 'changed' ELSE 'no_change' END AS status
FROM flagged WHERE changed OR prev_changed ORDER BY poll_id
"""


BUCKET_SNAPSHOT_SCHEMA = ("bucket STRING, prefix STRING, key STRING, poll_id BIGINT, size_bytes BIGINT, "
                          "etag STRING, last_modified TIMESTAMP")


def bucket_snapshot(polls: DataFrame, listings: DataFrame, as_of: _dt.datetime | str | None = None,
                    key_prefix: str = "") -> DataFrame:
    """Objects each monitor held at ``as_of``: the listing of its latest ok poll by then.

    ``as_of`` defaults to the latest ``polled_at`` of the poll table (one scalar, carried
    as epoch microseconds so no local time zone touches it).
    """
    if as_of is None:
        latest_us = polls.agg(F.max(F.unix_micros("polled_at"))).first()[0]
        if latest_us is None:
            return listings.sparkSession.createDataFrame([], BUCKET_SNAPSHOT_SCHEMA)
        limit = F.timestamp_micros(F.lit(latest_us))
    else:
        limit = F.lit(as_of).cast("timestamp")
    chosen = (polls.where((F.col("status") == "ok") & (F.col("polled_at") <= limit))
              .groupBy(*MONITOR).agg(F.max(F.struct("polled_at", "poll_id")).alias("last"))
              .select(*MONITOR, F.col("last.poll_id").alias("poll_id")))
    rows = listings.where(F.col("key").startswith(key_prefix)) if key_prefix else listings
    return (rows.join(chosen, "poll_id")
            .select("bucket", "prefix", "key", "poll_id", "size_bytes", "etag", "last_modified")
            .distinct())


BUCKET_SNAPSHOT_SQL = """
WITH chosen AS (
  SELECT bucket, prefix, arg_max(poll_id, (polled_at, poll_id)) AS poll_id
  FROM bucket_polls WHERE status = 'ok' AND polled_at <= (SELECT max(polled_at) FROM bucket_polls)
  GROUP BY bucket, prefix)
SELECT DISTINCT c.bucket, c.prefix, l.key, c.poll_id, l.size_bytes, l.etag, l.last_modified
FROM chosen c JOIN bucket_listings l ON l.poll_id = c.poll_id
"""


def snapshot_diff(polls: DataFrame, listings: DataFrame, poll_a: int, poll_b: int) -> DataFrame:
    """Keys in exactly one of two listings: 'added' if only in ``poll_b``, 'removed' if only in ``poll_a``.

    Both polls must exist with status ok; otherwise a ``ValueError`` is raised before
    any rows are produced (an absent listing must never look like an empty bucket).
    """
    found = {r["poll_id"]: r["status"] for r in
             polls.where(F.col("poll_id").isin(poll_a, poll_b)).select("poll_id", "status").collect()}
    for p in (poll_a, poll_b):
        if p not in found:
            raise ValueError(f"poll {p} is not in the poll table")
        if found[p] != "ok":
            raise ValueError(f"poll {p} has status {found[p]!r}; only ok polls have a listing")
    a = listings.where(F.col("poll_id") == poll_a).select("key").distinct().withColumn("in_a", F.lit(True))
    b = listings.where(F.col("poll_id") == poll_b).select("key").distinct().withColumn("in_b", F.lit(True))
    return (a.join(b, "key", "full_outer")
            .where(F.col("in_a").isNull() | F.col("in_b").isNull())
            .select("key", F.when(F.col("in_b").isNotNull(), "added").otherwise("removed").alias("change")))


def object_modifications(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Keys kept between consecutive ok polls whose etag changed (overwrites in place)."""
    seq = poll_sequence(polls)
    # Most objects stay as they are. Their rows are dropped first, so that few are left to join.
    near = _polls_near(-1, 1)
    rows = _side_by_side(listings, seq).withColumn("overwritten", F.min("etag").over(near) != F.max("etag").over(near))
    keys = key_sets(rows.where("home AND overwritten"), seq, ("etag", "size_bytes"))
    prev = (_shift_to_next(keys, seq)
            .select("poll_id", "key", F.col("etag").alias("old_etag"), F.col("size_bytes").alias("old_size")))
    cur = keys.select("poll_id", "key", F.col("etag").alias("new_etag"), F.col("size_bytes").alias("new_size"))
    return (cur.join(_sorted_side(prev), ["poll_id", "key"]).where(F.col("old_etag") != F.col("new_etag"))
            .join(seq.select("poll_id", "bucket", "prefix"), "poll_id")
            .select("poll_id", "bucket", "prefix", "key", "old_etag", "new_etag", "old_size", "new_size"))


OBJECT_MODIFICATIONS_SQL = f"""
WITH {SEQUENCE_CTES},
rows AS (SELECT DISTINCT poll_id, key, etag, size_bytes FROM bucket_listings)
SELECT s.poll_id, s.bucket, s.prefix, c.key, p.etag AS old_etag, c.etag AS new_etag,
       p.size_bytes AS old_size, c.size_bytes AS new_size
FROM seq s JOIN rows c ON c.poll_id = s.poll_id JOIN rows p ON p.poll_id = s.prev_id AND p.key = c.key
WHERE p.etag <> c.etag
"""


def object_lifetimes(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """First and last sighting, polls listed, spans of presence and presence at the end.

    A span starts at every listing whose previous ok poll did not list the key, so
    n_spans = n_polls minus the listings that continue a run.
    """
    seq = poll_sequence(polls)
    keys = key_sets(listings, seq)
    continued = (keys.join(_sorted_side(_shift_to_next(keys, seq)), ["poll_id", "key"], "left_semi")
                 .withColumn("continues", F.lit(1)))
    last = (seq.groupBy(*MONITOR).agg(F.max(F.struct("polled_at", "poll_id")).alias("last"))
            .select(F.col("last.poll_id").alias("poll_id"), F.lit(True).alias("at_end")))
    rows = (keys.join(seq.select("poll_id", "bucket", "prefix", "polled_at"), "poll_id")
            .join(_sorted_side(continued), ["poll_id", "key"], "left")
            .join(last, "poll_id", "left"))
    return rows.groupBy("bucket", "prefix", "key").agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count("*").alias("n_polls"),
        (F.count("*") - F.count("continues")).alias("n_spans"),
        F.coalesce(F.max("at_end"), F.lit(False)).alias("present_at_end"))


OBJECT_LIFETIMES_SQL = f"""
WITH {SEQUENCE_CTES},
ordered AS (SELECT s.*, row_number() OVER (PARTITION BY bucket, prefix ORDER BY polled_at, poll_id) AS rn,
                   count(*) OVER (PARTITION BY bucket, prefix) AS n_seq FROM seq s),
seen AS (SELECT o.bucket, o.prefix, k.key, o.polled_at, o.rn, o.n_seq FROM ordered o JOIN keys k ON k.poll_id = o.poll_id)
SELECT bucket, prefix, key, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS n_polls,
       count(*) - count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM seen p WHERE p.bucket = s.bucket AND p.prefix = s.prefix AND p.key = s.key AND p.rn = s.rn - 1)) AS n_spans,
       bool_or(rn = n_seq) AS present_at_end
FROM seen s GROUP BY bucket, prefix, key
"""


def bucket_growth(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Object count and bytes per ok poll with the change since the monitor's previous ok poll."""
    seq = poll_sequence(polls)
    sizes = (key_sets(listings, seq, ("size_bytes",))
             .groupBy("poll_id").agg(F.count("*").alias("n_keys"), F.sum("size_bytes").alias("total_bytes")))
    w = Window.partitionBy(*MONITOR).orderBy("polled_at", "poll_id")
    per_poll = (seq.join(sizes, "poll_id", "left")
                .select("poll_id", "bucket", "prefix", "polled_at",
                        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
                        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes")))
    return per_poll.select(
        "*",
        (F.col("n_keys") - F.lag("n_keys").over(w)).alias("delta_keys"),
        (F.col("total_bytes") - F.lag("total_bytes").over(w)).alias("delta_bytes"))


BUCKET_GROWTH_SQL = f"""
WITH {SEQUENCE_CTES},
sized AS (SELECT DISTINCT poll_id, key, size_bytes FROM bucket_listings),
per_poll AS (
  SELECT s.poll_id, s.bucket, s.prefix, s.polled_at,
         count(z.key) AS n_keys, coalesce(sum(z.size_bytes), 0) AS total_bytes
  FROM seq s LEFT JOIN sized z ON z.poll_id = s.poll_id GROUP BY s.poll_id, s.bucket, s.prefix, s.polled_at)
SELECT *, n_keys - lag(n_keys) OVER w AS delta_keys, total_bytes - lag(total_bytes) OVER w AS delta_bytes
FROM per_poll WINDOW w AS (PARTITION BY bucket, prefix ORDER BY polled_at, poll_id)
"""


def folder_change_counts_daily(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Added and removed keys per monitor, UTC day of the poll and top-level folder."""
    changes = listing_changes(polls, listings)
    days = polls.select("poll_id", utc_date("polled_at").alias("day"))
    return (changes.join(days, "poll_id")
            .withColumn("folder", F.substring_index("key", "/", 1))
            .groupBy("bucket", "prefix", "day", "folder")
            .agg(F.count_if(F.col("change") == "added").alias("n_added"),
                 F.count_if(F.col("change") == "removed").alias("n_removed")))


FOLDER_CHANGE_COUNTS_DAILY_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT c.bucket, c.prefix, CAST(timezone('UTC', s.polled_at) AS DATE) AS day,
       CASE WHEN strpos(c.key, '/') > 0 THEN substr(c.key, 1, strpos(c.key, '/') - 1) ELSE c.key END AS folder,
       count(*) FILTER (WHERE change = 'added') AS n_added, count(*) FILTER (WHERE change = 'removed') AS n_removed
FROM changes c JOIN seq s ON s.poll_id = c.poll_id GROUP BY 1, 2, 3, 4
"""


def poll_health_daily(polls: DataFrame) -> DataFrame:
    """Polls, successes, failures and the longest gap between ok polls per monitor and UTC day."""
    seq = poll_sequence(polls)
    gaps = (seq.where(F.col("prev_polled_at").isNotNull())
            .select(*MONITOR, utc_date("polled_at").alias("day"),
                    (F.unix_micros("polled_at") - F.unix_micros("prev_polled_at")).alias("gap_us"))
            .groupBy(*MONITOR, "day").agg((F.max("gap_us") / 1e6).alias("max_gap_seconds")))
    daily = (polls.groupBy(*MONITOR, utc_date("polled_at").alias("day"))
             .agg(F.count("*").alias("n_polls"),
                  F.count_if(F.col("status") == "ok").alias("n_ok"),
                  F.count_if(F.col("status") != "ok").alias("n_failed")))
    return daily.join(gaps, [*MONITOR, "day"], "left").select(
        *MONITOR, "day", "n_polls", "n_ok", "n_failed", "max_gap_seconds")


POLL_HEALTH_DAILY_SQL = f"""
WITH {SEQUENCE_CTES},
gaps AS (
  SELECT s.bucket, s.prefix, CAST(timezone('UTC', s.polled_at) AS DATE) AS day,
         max(epoch_us(s.polled_at) - epoch_us(p.polled_at)) / 1e6 AS max_gap_seconds
  FROM seq s JOIN seq p ON p.poll_id = s.prev_id GROUP BY 1, 2, 3),
daily AS (
  SELECT bucket, prefix, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS n_polls,
         count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status <> 'ok') AS n_failed
  FROM bucket_polls GROUP BY 1, 2, 3)
SELECT d.*, g.max_gap_seconds FROM daily d LEFT JOIN gaps g USING (bucket, prefix, day)
"""


def listing_anomalies(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows that break the listing rules, one row per (poll_id, key, reason)."""
    pairs = listings.groupBy("poll_id", "key").agg(F.count("*").alias("n_rows"))
    meta = polls.select("poll_id", "status", "prefix", F.lit(True).alias("known"))
    checked = pairs.join(meta, "poll_id", "left")
    reasons = F.filter(F.array(
        F.when(F.col("n_rows") > 1, F.lit("duplicate")),
        F.when(F.col("known").isNull(), F.lit("orphan_poll")),
        F.when(F.col("known") & (F.col("status") != "ok"), F.lit("failed_poll")),
        F.when(F.col("known") & ~F.col("key").startswith(F.col("prefix")), F.lit("outside_prefix"))),
        lambda r: r.isNotNull())
    return checked.select("poll_id", "key", F.explode(reasons).alias("reason"), "n_rows")


LISTING_ANOMALIES_SQL = """
WITH pairs AS (SELECT poll_id, key, count(*) AS n_rows FROM bucket_listings GROUP BY poll_id, key),
checked AS (SELECT p.*, b.status, b.prefix, b.poll_id IS NOT NULL AS known
            FROM pairs p LEFT JOIN bucket_polls b ON b.poll_id = p.poll_id)
SELECT poll_id, key, 'duplicate' AS reason, n_rows FROM checked WHERE n_rows > 1
UNION ALL SELECT poll_id, key, 'orphan_poll', n_rows FROM checked WHERE NOT known
UNION ALL SELECT poll_id, key, 'failed_poll', n_rows FROM checked WHERE known AND status <> 'ok'
UNION ALL SELECT poll_id, key, 'outside_prefix', n_rows FROM checked WHERE known AND NOT starts_with(key, prefix)
"""


# Keys added and removed between the first and the latest ok poll of the monitor
# that was polled last.
BUCKET_PERIOD_DIFF_SQL = """
WITH mon AS (SELECT bucket, prefix FROM bucket_polls WHERE status = 'ok' ORDER BY polled_at DESC, poll_id DESC LIMIT 1),
ends AS (SELECT arg_min(poll_id, (polled_at, poll_id)) AS a, arg_max(poll_id, (polled_at, poll_id)) AS b
         FROM bucket_polls p JOIN mon USING (bucket, prefix) WHERE p.status = 'ok'),
ka AS (SELECT DISTINCT key FROM bucket_listings WHERE poll_id = (SELECT a FROM ends)),
kb AS (SELECT DISTINCT key FROM bucket_listings WHERE poll_id = (SELECT b FROM ends))
SELECT key, 'added' AS change FROM kb WHERE key NOT IN (SELECT key FROM ka)
UNION ALL SELECT key, 'removed' FROM ka WHERE key NOT IN (SELECT key FROM kb)
"""


def detection_lag(polls: DataFrame, listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long each monitor takes to notice new objects.

    For every key a poll reports as added, the lag is the poll's ``polled_at`` minus
    the key's ``last_modified`` in that listing. Per monitor: number of additions, an
    approximate median lag (rank error at most n / ``accuracy``) and the exact
    largest lag, in seconds.
    """
    added = listing_changes(polls, listings).where(F.col("change") == "added")
    modified = listings.select("poll_id", "key", "last_modified").distinct()
    times = polls.select("poll_id", "polled_at")
    lags = (added.join(_sorted_side(modified), ["poll_id", "key"]).join(times, "poll_id")
            .select("bucket", "prefix",
                    ((F.unix_micros("polled_at") - F.unix_micros("last_modified")) / 1e6).alias("lag")))
    return lags.groupBy("bucket", "prefix").agg(
        F.count("*").alias("n_added"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"))


def folder_usage(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Objects and bytes under every folder at every depth, from each monitor's latest ok listing.

    A key's folders are '' and all its leading parts that end in '/', so a folder marker lies in its
    own folder. Keys are added up per folder that holds them directly, and only those sums are
    passed on to the folders above.
    """
    objects = bucket_snapshot(polls, listings)
    sums = [F.sum("n_objects").alias("n_objects"), F.sum("total_bytes").alias("total_bytes"), F.max("last_modified").alias("last_modified")]
    direct = (objects.select(*MONITOR, F.regexp_extract("key", "(?s)^(.*/)?", 0).alias("folder"), F.lit(1).cast("long").alias("n_objects"),
                             F.col("size_bytes").alias("total_bytes"), "last_modified")
              .groupBy(*MONITOR, "folder").agg(*sums))
    names = F.split("folder", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda depth: F.array_join(F.concat(F.slice(names, 1, depth - 1), F.array(F.lit(""))), "/"))
    return direct.withColumn("folder", F.explode(above)).groupBy(*MONITOR, "folder").agg(*sums)


FOLDER_USAGE_SQL = """
WITH latest AS (
  SELECT bucket, prefix, arg_max(poll_id, (polled_at, poll_id)) AS poll_id
  FROM bucket_polls WHERE status = 'ok' GROUP BY bucket, prefix),
objects AS (
  SELECT DISTINCT t.bucket, t.prefix, l.key, l.size_bytes, l.last_modified FROM latest t JOIN bucket_listings l ON l.poll_id = t.poll_id),
placed AS (
  SELECT *, unnest(list_transform(range(length(string_split(key, '/'))),
                                  lambda i: array_to_string(list_append(string_split(key, '/')[1:i], ''), '/'))) AS folder
  FROM objects)
SELECT bucket, prefix, folder, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS last_modified
FROM placed GROUP BY bucket, prefix, folder
"""


def object_moves(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Content that left some keys and turned up under others between consecutive ok listings.

    One row for each poll and etag that both a removed and an added key had: ``old_keys`` and
    ``new_keys`` list all such keys in order. Keys are gathered, never paired, and only for content
    that did move, so a bucket emptied of thousands of equal files gathers nothing.
    """
    seq = poll_sequence(polls)
    later = seq.where(F.col("prev_poll_id").isNotNull()).select("poll_id", "bucket", "prefix")
    # Most keys are listed by the polls beside as well. Such rows are dropped first, so that few are left to join.
    listed = F.bool_and(F.col("key").isNotNull() & F.col("etag").isNotNull())
    rows = (_side_by_side(listings, seq)
            .withColumn("came", ~F.coalesce(listed.over(_polls_near(-1, -1)), F.col("nth") == 1))
            .withColumn("went", ~F.coalesce(listed.over(_polls_near(1, 1)), F.col("latest"))))
    keys = key_sets(rows.where("home AND (came OR went)"), seq, ("etag", "came", "went"))
    current = keys.select("poll_id", "key", F.col("etag").alias("new_etag"), "came")
    previous = _shift_to_next(keys, seq).select("poll_id", "key", F.col("etag").alias("old_etag"), "went")
    changed = (current.join(previous, ["poll_id", "key"], "full_outer").where("old_etag IS NULL AND came OR new_etag IS NULL AND went")
               .select("poll_id", "key", F.coalesce("new_etag", "old_etag").alias("etag"), F.col("new_etag").isNotNull().alias("added")))
    moved = (changed.groupBy("poll_id", "etag").agg(F.bool_or("added").alias("came"), F.bool_and("added").alias("only_came"))
             .where("came AND NOT only_came").select("poll_id", "etag"))
    gathered = changed.join(_sorted_side(moved), ["poll_id", "etag"]).groupBy("poll_id", "etag").agg(
        F.sort_array(F.collect_list(F.when(~F.col("added"), F.col("key")))).alias("old_keys"),
        F.sort_array(F.collect_list(F.when(F.col("added"), F.col("key")))).alias("new_keys"))
    return gathered.join(later, "poll_id").select("poll_id", "bucket", "prefix", "etag", "old_keys", "new_keys")


OBJECT_MOVES_SQL = f"""
WITH {SEQUENCE_CTES},
content AS (SELECT DISTINCT poll_id, key, etag FROM bucket_listings),
moved AS (
  SELECT c.poll_id, c.bucket, c.prefix, c.change, c.key, k.etag
  FROM changes c JOIN seq s ON s.poll_id = c.poll_id
       JOIN content k ON k.key = c.key AND k.poll_id = CASE WHEN c.change = 'added' THEN s.poll_id ELSE s.prev_id END)
SELECT poll_id, bucket, prefix, etag, list(key ORDER BY key) FILTER (WHERE change = 'removed') AS old_keys,
       list(key ORDER BY key) FILTER (WHERE change = 'added') AS new_keys
FROM moved GROUP BY poll_id, bucket, prefix, etag
HAVING count(*) FILTER (WHERE change = 'removed') > 0 AND count(*) FILTER (WHERE change = 'added') > 0
"""


MARKER = "_SUCCESS"


def writes_after_success(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Files written to a folder after its ``_SUCCESS`` marker declared it complete.

    A folder is complete from the first ok poll that lists its marker. A file at any depth below it is late
    if a later ok poll lists it, and the completing poll doesn't or with another etag. Returns (bucket,
    prefix, folder, key, completed_at, late_at), ``late_at`` being the time of the first such poll.
    """
    order = Window.partitionBy(*MONITOR).orderBy("polled_at", "poll_id")
    seq = polls.where("status = 'ok'").select("poll_id", *MONITOR, "polled_at", F.row_number().over(order).alias("nth"))
    seen = key_sets(listings, seq, ("etag",)).join(seq, "poll_id")
    complete = (seen.where(F.col("key").rlike(f"(^|/){MARKER}\\z")).groupBy(*MONITOR, F.regexp_replace("key", f"{MARKER}\\z", "").alias("folder"))
                .agg(F.min(F.struct("nth", "polled_at")).alias("completed")))
    # Folders are looked up once for each key, not for each poll that lists it.
    parts = F.split("key", "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    members = (seen.select(*MONITOR, "key").distinct().select("*", F.explode(folders).alias("folder"))
               .join(complete, [*MONITOR, "folder"]).where(F.col("key") != F.concat("folder", F.lit(MARKER))))
    # A version that the completing poll lists is never late, however often it comes back.
    versions = (seen.join(_sorted_side(members), [*MONITOR, "key"]).where("nth >= completed.nth")
                .groupBy(*MONITOR, "folder", "key", "completed", "etag").agg(F.min(F.struct("nth", "polled_at")).alias("first"))
                .where("first.nth > completed.nth"))
    return versions.groupBy(*MONITOR, "folder", "key", F.col("completed.polled_at").alias("completed_at")).agg(
        F.min("first.polled_at").alias("late_at"))


WRITES_AFTER_SUCCESS_SQL = """
WITH seq AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, prefix ORDER BY polled_at, poll_id) AS nth FROM bucket_polls WHERE status = 'ok'),
seen AS (SELECT DISTINCT s.bucket, s.prefix, s.nth, s.polled_at, l.key, l.etag FROM bucket_listings l JOIN seq s USING (poll_id)),
complete AS (
  SELECT bucket, prefix, left(key, length(key) - 8) AS folder, min(nth) AS nth, min(polled_at) AS completed_at
  FROM seen WHERE key = '_SUCCESS' OR ends_with(key, '/_SUCCESS') GROUP BY ALL)
SELECT c.bucket, c.prefix, c.folder, s.key, c.completed_at, min(s.polled_at) AS late_at
FROM complete c JOIN seen s ON s.bucket = c.bucket AND s.prefix = c.prefix AND s.nth > c.nth
     AND starts_with(s.key, c.folder) AND s.key <> c.folder || '_SUCCESS'
WHERE NOT EXISTS (SELECT 1 FROM seen b WHERE b.bucket = c.bucket AND b.prefix = c.prefix AND b.nth = c.nth AND b.key = s.key AND b.etag = s.etag)
GROUP BY ALL
"""
