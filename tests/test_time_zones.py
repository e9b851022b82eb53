"""Day, hour and minute buckets are UTC whatever the session time zone is."""

import pytest

from riverbed.operators import landing, listings, topics
from riverbed.plans import monitor_jobs, stream_jobs
from tests.oracle import assert_same, duckdb_connection


@pytest.mark.parametrize("job,sql", [
    (monitor_jobs.folder_change_counts_daily, listings.FOLDER_CHANGE_COUNTS_DAILY_SQL),
    (monitor_jobs.poll_health_daily, listings.POLL_HEALTH_DAILY_SQL),
    (monitor_jobs.bucket_snapshot, listings.BUCKET_SNAPSHOT_SQL),
    (stream_jobs.file_arrivals_hourly, landing.FILE_ARRIVALS_HOURLY_SQL),
    (stream_jobs.topic_counts_per_minute, topics.TOPIC_COUNTS_PER_MINUTE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_buckets_ignore_session_time_zone(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, folder), duckdb_connection(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
