"""Property graphs held as a node table and an edge table.

The exports repeat some rows and a few edges point at nodes that were never
exported. :func:`clean_nodes` and :func:`clean_edges` give every other job one row
per id, label sets as sorted distinct arrays, and only edges whose two endpoints
exist. Endpoint checks are semi-joins, so the node table is never materialised on
one side; adaptive execution broadcasts it only when its measured size allows and
splits hot endpoints such as hub merchants.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.labels import has_label, has_labels, label_set

# DuckDB building blocks for the reference SQL below: the deduplicated graph with
# dangling edges removed.
CLEAN_GRAPH_CTES = """
clean_nodes AS (
  SELECT DISTINCT id, list_sort(list_distinct(labels)) AS labels, name, amount, created_at
  FROM graph_nodes),
clean_edges AS (
  SELECT DISTINCT id, src, dst, type, created_at FROM graph_edges
  WHERE src IN (SELECT id FROM graph_nodes) AND dst IN (SELECT id FROM graph_nodes))
"""


def clean_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id with its label set normalised (sorted, distinct).

    Rows sharing an id are identical copies, so a plain ``distinct`` (a hash
    aggregate on the row) removes them; keeping one row per id with ``first`` would
    force a sort-based aggregate because of the array column.
    """
    return nodes.distinct().withColumn("labels", label_set("labels"))


def clean_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per edge id whose source and target both exist among the nodes."""
    ids = nodes.select("id")
    deduped = edges.distinct()
    return (deduped
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*edges.columns))


def dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with an endpoint absent from the node export, naming which ends are missing."""
    ids = nodes.select("id").distinct()
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok"))
    flagged = (edges.select("id", "src", "dst", "type").distinct()
               .join(src_ok, "src", "left").join(dst_ok, "dst", "left"))
    missing = (F.when(F.col("src_ok").isNull() & F.col("dst_ok").isNull(), "both")
               .when(F.col("src_ok").isNull(), "src")
               .when(F.col("dst_ok").isNull(), "dst"))
    return (flagged.withColumn("missing", missing)
            .where(F.col("missing").isNotNull())
            .select("id", "src", "dst", "type", "missing"))


DANGLING_EDGES_SQL = """
SELECT DISTINCT id, src, dst, type,
       CASE WHEN src NOT IN (SELECT id FROM graph_nodes) AND dst NOT IN (SELECT id FROM graph_nodes) THEN 'both'
            WHEN src NOT IN (SELECT id FROM graph_nodes) THEN 'src' ELSE 'dst' END AS missing
FROM graph_edges
WHERE src NOT IN (SELECT id FROM graph_nodes) OR dst NOT IN (SELECT id FROM graph_nodes)
"""


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (fails if it already exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def count_nodes(nodes: DataFrame) -> DataFrame:
    """TotalNodes: distinct node ids, one row holding 0 on an empty table."""
    return nodes.agg(F.count_distinct("id").cast("bigint").alias("TotalNodes"))


NODE_COUNT_SQL = "SELECT count(DISTINCT id) AS TotalNodes FROM graph_nodes"


def count_edges(edges: DataFrame) -> DataFrame:
    """TotalRelationships: distinct edge ids of the cleaned edge table."""
    return edges.agg(F.count_distinct("id").cast("bigint").alias("TotalRelationships"))


EDGE_COUNT_SQL = f"WITH {CLEAN_GRAPH_CTES} SELECT count(*) AS TotalRelationships FROM clean_edges"


def label_set_counts(nodes: DataFrame) -> DataFrame:
    """Nodes per whole label set (a fraudster client counts only under its pair)."""
    return (nodes.groupBy(label_set("labels").alias("Label"))
            .agg(F.count("*").alias("Count"))
            .orderBy(F.desc("Count"), "Label"))


LABEL_SET_COUNTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT labels AS Label, count(*) AS Count FROM clean_nodes GROUP BY labels ORDER BY Count DESC
"""


def edge_type_counts(edges: DataFrame) -> DataFrame:
    return (edges.groupBy(F.col("type").alias("RelationshipType"))
            .agg(F.count("*").alias("Count"))
            .orderBy(F.desc("Count"), "RelationshipType"))


EDGE_TYPE_COUNTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT type AS RelationshipType, count(*) AS Count FROM clean_edges GROUP BY type ORDER BY Count DESC
"""


def nodes_by_label(nodes: DataFrame, label: str = "User") -> DataFrame:
    """Nodes carrying ``label`` with their properties as columns (a label scan)."""
    return (nodes.where(has_label(label))
            .select("id", label_set("labels").alias("labels"), "name", "amount", "created_at"))


USER_NODES_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT id, labels, name, amount, created_at FROM clean_nodes WHERE list_contains(labels, 'User')
"""


def nodes_with_labels(nodes: DataFrame, all_of: Iterable[str] = ("Client", "FirstPartyFraudster"),
                      none_of: Iterable[str] = ()) -> DataFrame:
    return (nodes.where(has_labels(all_of, none_of))
            .select("id", label_set("labels").alias("labels"), "name"))


NODES_WITH_LABELS_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT id, labels, name FROM clean_nodes
WHERE list_contains(labels, 'Client') AND list_contains(labels, 'FirstPartyFraudster')
"""


def graph_schema(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label-level summary: (src_label, rel_type, dst_label) triples that occur, plus
    (label, NULL, NULL) for labels carried only by nodes that touch no edge.

    Label sets are few, so the joined edges collapse to distinct
    (source set, type, target set) combinations before any label is exploded.
    """
    src = nodes.select(F.col("id").alias("src"), F.col("labels").alias("src_labels"))
    dst = nodes.select(F.col("id").alias("dst"), F.col("labels").alias("dst_labels"))
    combos = (edges.select("src", "dst", "type").join(src, "src").join(dst, "dst")
              .select("src_labels", "type", "dst_labels").distinct())
    triples = (combos
               .select(F.explode("src_labels").alias("src_label"), "type", "dst_labels")
               .select("src_label", F.col("type").alias("rel_type"),
                       F.explode("dst_labels").alias("dst_label"))
               .distinct())
    endpoints = (edges.select(F.col("src").alias("id"))
                 .union(edges.select(F.col("dst").alias("id"))).distinct()
                 .withColumn("is_endpoint", F.lit(True)))
    per_label = (nodes.select("id", "labels").join(endpoints, "id", "left")
                 .select(F.explode("labels").alias("label"),
                         F.coalesce("is_endpoint", F.lit(False)).alias("is_endpoint"))
                 .groupBy("label").agg(F.max("is_endpoint").alias("touches_edge")))
    unlinked = (per_label.where(~F.col("touches_edge"))
                .select(F.col("label").alias("src_label"),
                        F.lit(None).cast("string").alias("rel_type"),
                        F.lit(None).cast("string").alias("dst_label")))
    return triples.unionByName(unlinked)


GRAPH_SCHEMA_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
node_labels AS (SELECT id, unnest(labels) AS label FROM clean_nodes),
endpoints AS (SELECT src AS id FROM clean_edges UNION SELECT dst FROM clean_edges)
SELECT DISTINCT s.label AS src_label, e.type AS rel_type, d.label AS dst_label
FROM clean_edges e JOIN node_labels s ON s.id = e.src JOIN node_labels d ON d.id = e.dst
UNION ALL
SELECT label, NULL, NULL FROM (
  SELECT label FROM node_labels
  EXCEPT SELECT label FROM node_labels WHERE id IN (SELECT id FROM endpoints)) t
"""


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every node; partial aggregation absorbs hub nodes."""
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    return (nodes.select("id").join(out_deg, "id", "left").join(in_deg, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


NODE_DEGREES_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT n.id,
       (SELECT count(*) FROM clean_edges e WHERE e.src = n.id) AS out_degree,
       (SELECT count(*) FROM clean_edges e WHERE e.dst = n.id) AS in_degree
FROM clean_nodes n
"""


def top_hubs(nodes: DataFrame, edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nodes with most incident edges (a self-loop adds 2), ties by id.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition ever move; the rank is numbered over those ``k`` rows.
    """
    degrees = (node_degrees(nodes, edges)
               .select("id", (F.col("out_degree") + F.col("in_degree")).alias("degree")))
    top = degrees.orderBy(F.desc("degree"), "id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("degree"), "id")))
    return (ranked.join(nodes.select("id", "labels"), "id")
            .select(F.col("rank").cast("int").alias("rank"), "id", "degree",
                    label_set("labels").alias("labels"))
            .orderBy("rank"))


TOP_HUBS_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
deg AS (
  SELECT n.id, n.labels,
         (SELECT count(*) FROM clean_edges e WHERE e.src = n.id) +
         (SELECT count(*) FROM clean_edges e WHERE e.dst = n.id) AS degree
  FROM clean_nodes n)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree, labels
FROM deg ORDER BY degree DESC, id LIMIT 20
"""


def transaction_amounts_by_type(nodes: DataFrame) -> DataFrame:
    """Count and amount statistics per transaction type (its labels besides Transaction)."""
    tx = nodes.where(has_label("Transaction")).select(
        F.array_join(F.sort_array(F.array_except(F.array_distinct("labels"),
                                                 F.array(F.lit("Transaction")))), ":")
        .alias("transaction_type"),
        "amount")
    return tx.groupBy("transaction_type").agg(
        F.count("*").alias("n_transactions"),
        F.count("amount").alias("n_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


TRANSACTION_AMOUNTS_BY_TYPE_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT array_to_string(list_filter(labels, lambda x: x <> 'Transaction'), ':') AS transaction_type,
       count(*) AS n_transactions, count(amount) AS n_amounts,
       coalesce(sum(amount), 0.0) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM clean_nodes WHERE list_contains(labels, 'Transaction') GROUP BY 1
"""


def incidences(edges: DataFrame, with_other: bool = False) -> DataFrame:
    """Each edge seen from its endpoints, direction ignored: (node, edge id, type[, other]).

    A self-loop is incident to its node once.
    """
    cols_fwd = [F.col("src").alias("node"), "id", "type"]
    cols_rev = [F.col("dst").alias("node"), "id", "type"]
    if with_other:
        cols_fwd.append(F.col("dst").alias("other"))
        cols_rev.append(F.col("src").alias("other"))
    return (edges.select(*cols_fwd)
            .unionByName(edges.where(F.col("src") != F.col("dst")).select(*cols_rev)))


def two_hop_path_counts(edges: DataFrame) -> DataFrame:
    """Ordered pairs of distinct edges meeting at a node, counted per pair of types.

    Instead of enumerating paths (quadratic around hubs), each node's incident edges
    are first counted per type; a node then contributes d_a * d_b for a != b and
    d_a * (d_a - 1) for a == b. Per node there are at most as many rows as edge
    types, so the self-join on the node is bounded whatever the degree.
    """
    per_type = incidences(edges).groupBy("node", "type").agg(F.count("*").alias("d"))
    a = per_type.select("node", F.col("type").alias("type_1"), F.col("d").alias("d1"))
    b = per_type.select("node", F.col("type").alias("type_2"), F.col("d").alias("d2"))
    pairs = a.join(b, "node").select(
        "type_1", "type_2",
        F.when(F.col("type_1") == F.col("type_2"), F.col("d1") * (F.col("d1") - 1))
         .otherwise(F.col("d1") * F.col("d2")).alias("n"))
    return (pairs.groupBy("type_1", "type_2").agg(F.sum("n").cast("bigint").alias("n_paths"))
            .where(F.col("n_paths") > 0))


TWO_HOP_PATH_COUNTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
inc AS (SELECT src AS node, id, type FROM clean_edges
        UNION ALL SELECT dst, id, type FROM clean_edges WHERE src <> dst)
SELECT a.type AS type_1, b.type AS type_2, count(*) AS n_paths
FROM inc a JOIN inc b ON a.node = b.node AND a.id <> b.id
GROUP BY 1, 2
"""


GRAPH_NODES_CLEAN_SQL = f"WITH {CLEAN_GRAPH_CTES} SELECT id, labels, name, amount, created_at FROM clean_nodes"

GRAPH_EDGES_CLEAN_SQL = f"WITH {CLEAN_GRAPH_CTES} SELECT id, src, dst, type, created_at FROM clean_edges"


def connection_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges per (src_label, type, dst_label); an edge counts for every label pair of its ends.

    Edges are counted per pair of whole label sets first, of which there are few.
    """
    labels = nodes.select("id", "labels")
    per_set = (edges.join(labels.select(F.col("id").alias("src"), F.col("labels").alias("src_labels")), "src")
               .join(labels.select(F.col("id").alias("dst"), F.col("labels").alias("dst_labels")), "dst")
               .groupBy("src_labels", "type", "dst_labels").agg(F.count("*").alias("n")))
    return (per_set.withColumn("src_label", F.explode("src_labels")).withColumn("dst_label", F.explode("dst_labels"))
            .groupBy("src_label", "type", "dst_label").agg(F.sum("n").alias("n_edges")))
