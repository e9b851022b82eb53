"""Text objects read line by line, in batch or as new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text objects at ``path`` (a file, folder or glob on any
    Hadoop-compatible store), with the object it came from.

    Store settings (endpoints, credentials) belong in the session's
    ``spark.hadoop.*`` configuration, never in code.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.input_file_name().alias("dump_file"), "value")
