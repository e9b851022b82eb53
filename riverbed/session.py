"""Session settings and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all day/hour/minute bucketing, adaptive
# execution for runtime join strategy, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "riverbed",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir``; on a cluster that setting must point at shared storage.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs
    that cut lineage or keep streaming state write only below this folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running iterative or streaming jobs")
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") if root else None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/riverbed/{job}/{uuid.uuid4().hex}"


def materialize(df, label: str = "step"):
    """Write ``df`` once to a fresh folder below the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but runs the plan a single
    time (an eager ``checkpoint()`` of an unpersisted plan computes it twice), and
    the stored columnar copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rounds:
    """The stored rounds of one iterative computation, keeping only the latest.

    ``keep(df)`` writes the new round below the shared checkpoint folder and reads it
    back; once the new round is stored, the folder of the round it replaces (made by
    this same object, and no longer read by any plan) is deleted, so an iteration
    over a large edge list holds one or two copies on disk instead of one per round.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self.current: str | None = None

    def keep(self, df):
        path = work_dir(self.spark, self.label)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        if self.current is not None:
            self._delete(self.current)
        self.current = path
        return stored

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
