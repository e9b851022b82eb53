"""Property graphs read as a node table and an edge table in any Spark data source format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.sources.tables import SCHEMAS


def read_graph(spark: SparkSession, nodes_path: str, edges_path: str, fmt: str = "parquet",
               **options: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) read with their declared schemas; Parquet by default.

    ``options`` are passed to both readers (for example a JDBC table name or CSV
    settings), so exports held in another format need no conversion step.
    """
    def load(path, name):
        return spark.read.format(fmt).schema(SCHEMAS[name]).options(**options).load(path)
    return load(nodes_path, "graph_nodes"), load(edges_path, "graph_edges")
