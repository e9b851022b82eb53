"""Running category counts over dump lines that keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators import categories
from riverbed.streaming.ledger import BatchLedger, run_available

COUNT_SCHEMA = "category STRING, count BIGINT"


def running_category_counts(lines: DataFrame, out_dir: str) -> DataFrame:
    """Each micro-batch adds its category counts to the counts table; the table's
    current value is the sum per category. The source's offset log and the ledger's
    write-once batches make a restart count every line exactly once."""
    ledger = BatchLedger(lines.sparkSession, f"{out_dir}/counts", COUNT_SCHEMA)
    run_available(lines, lambda batch, batch_id: ledger.write(categories.category_counts(batch), batch_id),
                  f"{out_dir}/checkpoint")
    return ledger.read().groupBy("category").agg(F.sum("count").cast("bigint").alias("count"))
