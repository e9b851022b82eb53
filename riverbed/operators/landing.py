"""Landing folder: files written, overwritten and deleted in a watched folder.

The event table records every put and delete with the file's modification time
and whole body. A file is *admitted* once, with the body of its first put (earliest
modification time, ties to the smallest body); hidden paths (a segment starting
with '_' or '.') are never admitted. Every job reduces per path with a grouped
min/max of a struct, which aggregates partially on each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.text import count_lines, is_hidden_path, split_lines


def admitted_files(events: DataFrame) -> DataFrame:
    """(path, modified_at, size_bytes, body) of the first put of every visible path."""
    puts = events.where((F.col("event") == "put") & ~is_hidden_path("path"))
    return (puts.groupBy("path")
            .agg(F.min(F.struct("modified_at", "body", "size_bytes")).alias("first"))
            .select("path", "first.modified_at", "first.size_bytes", "first.body"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: (filename, value)."""
    return files.select(F.col("path").alias("filename"), F.explode(split_lines("body")).alias("value"))


FIRST_PUTS_CTE = r"""
first_puts AS (
  SELECT path, arg_min(modified_at, (modified_at, body)) AS modified_at,
         arg_min(size_bytes, (modified_at, body)) AS size_bytes, arg_min(body, (modified_at, body)) AS body
  FROM landing_files
  WHERE event = 'put' AND NOT regexp_matches(path, '(^|/)[_.]')
  GROUP BY path)
"""


def file_arrival_log(events: DataFrame) -> DataFrame:
    """One record per admitted file: its first put's time, size and line count."""
    return admitted_files(events).select("path", "modified_at", "size_bytes",
                                         count_lines("body").alias("n_lines"))


FILE_ARRIVAL_LOG_SQL = f"""
WITH {FIRST_PUTS_CTE}
SELECT path, modified_at, size_bytes,
       CASE WHEN body = '' THEN 0
            ELSE len(regexp_split_to_array(body, '\\r\\n|\\n|\\r'))
                 - CASE WHEN regexp_matches(body, '(\\r\\n|\\n|\\r)$') THEN 1 ELSE 0 END END AS n_lines
FROM first_puts
"""


FILE_ARRIVALS_SQL = f"""
WITH {FIRST_PUTS_CTE},
split AS (
  SELECT path, regexp_split_to_array(body, '\\r\\n|\\n|\\r') AS parts,
         regexp_matches(body, '(\\r\\n|\\n|\\r)$') AS ends FROM first_puts WHERE body <> '')
SELECT unnest(CASE WHEN ends THEN parts[1:len(parts) - 1] ELSE parts END) AS value, path AS filename FROM split
"""


def arrivals_per_hour(admitted: DataFrame) -> DataFrame:
    """Admitted files and their lines per UTC hour of modification time."""
    return (admitted.groupBy(F.window("modified_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_files"), F.sum(count_lines("body")).cast("bigint").alias("n_lines"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_files", "n_lines"))


FILE_ARRIVALS_HOURLY_SQL = f"""
WITH {FIRST_PUTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, modified_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, modified_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_files,
       sum(CASE WHEN body = '' THEN 0
                ELSE len(regexp_split_to_array(body, '\\r\\n|\\n|\\r'))
                     - CASE WHEN regexp_matches(body, '(\\r\\n|\\n|\\r)$') THEN 1 ELSE 0 END END) AS n_lines
FROM first_puts GROUP BY 1, 2
"""


def file_versions(events: DataFrame) -> DataFrame:
    """Per path (hidden ones included): puts, deletes, distinct bodies and the last event."""
    rows = events.dropDuplicates()
    is_put = F.col("event") == "put"
    is_delete = F.col("event") == "delete"
    return rows.groupBy("path").agg(
        F.count_if(is_put).alias("n_puts"),
        F.count_if(is_delete).alias("n_deletes"),
        F.count_distinct(F.when(is_put, F.col("body"))).alias("n_bodies"),
        F.min(F.when(is_put, F.col("modified_at"))).alias("first_put_at"),
        F.max(F.struct("modified_at", is_delete.alias("d"))).alias("last"),
    ).select("path", "n_puts", "n_deletes", "n_bodies", "first_put_at",
             F.col("last.modified_at").alias("last_event_at"),
             F.when(F.col("last.d"), "delete").otherwise("put").alias("last_event"))


FILE_VERSIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM landing_files)
SELECT path, count(*) FILTER (WHERE event = 'put') AS n_puts, count(*) FILTER (WHERE event = 'delete') AS n_deletes,
       count(DISTINCT body) FILTER (WHERE event = 'put') AS n_bodies,
       min(modified_at) FILTER (WHERE event = 'put') AS first_put_at,
       max(modified_at) AS last_event_at,
       CASE WHEN bool_or(event = 'delete' AND modified_at = (SELECT max(r2.modified_at) FROM rows r2 WHERE r2.path = r.path))
            THEN 'delete' ELSE 'put' END AS last_event
FROM rows r GROUP BY path
"""


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per path: latest time, a delete beats a put at that time, then
    the smallest body among puts. Returned with a ``deleted`` flag."""
    rank = F.struct((-F.unix_micros("modified_at")).alias("t"),
                    (F.col("event") != "delete").alias("not_delete"),
                    F.col("body").alias("body"),
                    F.col("modified_at").alias("modified_at"),
                    F.col("size_bytes").alias("size_bytes"))
    return (events.groupBy("path").agg(F.min(rank).alias("w"))
            .select("path", F.col("w.modified_at").alias("modified_at"),
                    F.col("w.size_bytes").alias("size_bytes"), F.col("w.body").alias("body"),
                    (~F.col("w.not_delete")).alias("deleted")))


def mirror(events: DataFrame) -> DataFrame:
    """The folder's current files: paths whose winning event is a put."""
    return (latest_events(events).where(~F.col("deleted"))
            .select("path", "modified_at", "size_bytes", "body"))


LANDING_FOLDER_MERGE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM landing_files),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC,
                                        CASE WHEN event = 'delete' THEN 0 ELSE 1 END, body) AS rn FROM rows)
SELECT path, modified_at, size_bytes, body FROM ranked WHERE rn = 1 AND event = 'put'
"""


def landing_corrections(events: DataFrame) -> DataFrame:
    """Lines of admitted files that the folder no longer holds as often as they were read.

    Returns (path, line, n_read, n_now): how often a line stands in the body that was admitted (the
    first put) and in the folder's current one, which is none after a delete. The order of lines
    doesn't matter. Only files whose body changed are split into lines.
    """
    known = events.where(F.col("event").isin("put", "delete") & ~is_hidden_path("path")).withColumn("body", F.coalesce("body", F.lit("")))
    is_put = F.col("event") == "put"
    latest = F.struct((-F.unix_micros("modified_at")).alias("t"), is_put.alias("held"), F.when(is_put, F.col("body")).alias("body"))
    files = (known.groupBy("path").agg(F.min(F.when(is_put, F.struct("modified_at", "body"))).alias("first"), F.min(latest).alias("last"))
             .select("path", F.col("first.body").alias("read"), F.when(F.col("last.held"), F.col("last.body")).otherwise("").alias("now"))
             .where("read <> now"))
    sides = F.array(*[F.struct(split_lines(body).alias("lines"), F.lit(body == "read").alias("read")) for body in ("read", "now")])
    lines = files.select("path", F.inline(sides)).select("path", "read", F.explode("lines").alias("line"))
    counts = lines.groupBy("path", "line").agg(F.count_if("read").alias("n_read"), F.count_if(~F.col("read")).alias("n_now"))
    return counts.where("n_read <> n_now")


LANDING_CORRECTIONS_SQL = r"""
WITH events AS (
  SELECT path, event, modified_at, coalesce(body, '') AS body FROM landing_files
  WHERE event IN ('put', 'delete') AND NOT regexp_matches(path, '(^|/)[_.]')),
bodies AS (
  SELECT path, true AS read, arg_min(body, (modified_at, body)) AS body FROM events WHERE event = 'put' GROUP BY path
  UNION ALL
  SELECT path, false, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, event = 'put', body) AS nth FROM events)
  WHERE nth = 1 AND event = 'put'),
lines AS (
  SELECT path, read, unnest(regexp_split_to_array(regexp_replace(body, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line
  FROM bodies WHERE body <> '')
SELECT path, line, count(*) FILTER (WHERE read) AS n_read, count(*) FILTER (WHERE NOT read) AS n_now
FROM lines GROUP BY path, line HAVING n_read <> n_now
"""


MICROS_PER_DAY = 86_400_000_000


def _next_midnight(time: str) -> Column:
    """Number of the first UTC day that starts at or after ``time``."""
    return F.expr(f"(unix_micros({time}) + pmod(-unix_micros({time}), {MICROS_PER_DAY})) div {MICROS_PER_DAY}")


def midnight_polls(events: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """A poll at every UTC midnight from the first event of a folder to the last, numbered by day."""
    return (events.where(F.col("event").isin("put", "delete")).agg(F.min(_next_midnight("modified_at")).alias("first"),
                                                                   F.max(_next_midnight("modified_at")).alias("last"))
            .where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("poll_id"))
            .select("poll_id", F.lit(bucket).alias("bucket"), F.lit(prefix).alias("prefix"),
                    F.timestamp_micros(F.col("poll_id") * MICROS_PER_DAY).alias("polled_at"), F.lit("ok").alias("status")))


def midnight_listings(events: DataFrame, prefix: str = "") -> DataFrame:
    """What a folder held at every UTC midnight, from its puts and deletes: (poll_id, key), hidden and empty files too.

    Only keys under ``prefix`` are read. A path's events of one day count as its last one (a
    delete wins a tie), so a path written a million times a day is one row.
    """
    known = events.where(F.col("event").isin("put", "delete"))
    last = known.agg(F.max(_next_midnight("modified_at"))).first()[0]
    daily = (known.where(F.col("path").startswith(prefix)).groupBy("path", _next_midnight("modified_at").alias("poll_id"))
             .agg(F.max(F.struct("modified_at", (F.col("event") == "delete").alias("gone"))).alias("state")))
    until = F.lead("poll_id").over(Window.partitionBy("path").orderBy("poll_id"))
    held = daily.withColumn("until", until).where("NOT state.gone")
    return held.select(F.explode(F.sequence("poll_id", F.coalesce(F.col("until") - 1, F.lit(last)))).alias("poll_id"), F.col("path").alias("key"))


LIVE_BUCKET_SQL = """
WITH events AS (SELECT path, event, modified_at FROM landing_files WHERE event IN ('put', 'delete')),
polls AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 DAY, min(modified_at) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND),
                                time_bucket(INTERVAL 1 DAY, max(modified_at) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS polled_at
  FROM events),
held AS (
  SELECT p.polled_at, e.path AS key FROM polls p JOIN events e ON e.modified_at <= p.polled_at
  GROUP BY p.polled_at, e.path HAVING arg_max(e.event, (e.modified_at, e.event = 'delete')) = 'put')
SELECT polled_at, key, 'added' AS change FROM held h
WHERE polled_at > (SELECT min(polled_at) FROM polls) AND NOT EXISTS (
  SELECT 1 FROM held b WHERE b.key = h.key AND b.polled_at = h.polled_at - INTERVAL 1 DAY)
UNION ALL
SELECT polled_at + INTERVAL 1 DAY, key, 'removed' FROM held h
WHERE polled_at < (SELECT max(polled_at) FROM polls) AND NOT EXISTS (
  SELECT 1 FROM held b WHERE b.key = h.key AND b.polled_at = h.polled_at + INTERVAL 1 DAY)
"""
