"""Declared schemas and readers for the seven exports the jobs work on.

Reading with a declared schema avoids inference passes over large folders and
keeps column types stable when a folder holds files from several writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per line of a wiki XML dump file, as a line reader returns it.
    "dump_lines": "dump_file STRING, line_no BIGINT, value STRING",
    # One row per listing attempt of a monitored bucket.
    "bucket_polls": "poll_id BIGINT, bucket STRING, prefix STRING, polled_at TIMESTAMP, status STRING",
    # The keys each successful poll returned.
    "bucket_listings": "poll_id BIGINT, key STRING, size_bytes BIGINT, etag STRING, last_modified TIMESTAMP",
    # Writes seen in a watched landing folder.
    "landing_files": "path STRING, event STRING, modified_at TIMESTAMP, size_bytes BIGINT, body STRING",
    # Records of a message topic in the shape of a Kafka source.
    "topic_records": ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                      "`timestamp` TIMESTAMP, timestampType INT"),
    # Node export of a property graph.
    "graph_nodes": "id BIGINT, labels ARRAY<STRING>, name STRING, amount DOUBLE, created_at TIMESTAMP",
    # Relationship export of the same graph.
    "graph_edges": "id BIGINT, src BIGINT, dst BIGINT, type STRING, created_at TIMESTAMP",
}


# Spark's file streams skip files a week older than the newest one unless told otherwise.
ANY_AGE = ("maxFileAge", "36500d")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether a folder of tables holds table ``name``."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of an export folder (or glob) with its declared schema.

    New Parquet files appearing under ``path`` become new micro-batches; the source's
    offset log makes every file count exactly once across restarts, however old it is.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(*ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_dump_lines(spark, base_dir):
    return read_table(spark, base_dir, "dump_lines")


def read_bucket_polls(spark, base_dir):
    return read_table(spark, base_dir, "bucket_polls")


def read_bucket_listings(spark, base_dir):
    return read_table(spark, base_dir, "bucket_listings")


def read_landing_files(spark, base_dir):
    return read_table(spark, base_dir, "landing_files")


def read_topic_records(spark, base_dir):
    return read_table(spark, base_dir, "topic_records")


def read_graph_nodes(spark, base_dir):
    return read_table(spark, base_dir, "graph_nodes")


def read_graph_edges(spark, base_dir):
    return read_table(spark, base_dir, "graph_edges")
