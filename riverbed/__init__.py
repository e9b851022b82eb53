"""riverbed: Spark-native jobs for wiki text, bucket monitoring, landing folders,
topic streams and property-graph fraud analysis.

Every job is a function from DataFrames to DataFrames. Sources in
``riverbed.sources`` read the raw exports with declared schemas, the operators in
``riverbed.operators`` hold the batch logic, ``riverbed.streaming`` runs the same
logic incrementally with exactly-once sinks, and ``riverbed.plans`` wires them into
named jobs that take a SparkSession and a folder of tables.
"""

__all__ = ["session"]
