"""Graph jobs over the node and relationship exports in a folder of tables.

Every job starts from the cleaned graph: one row per node id with a normalised
label set, and only edges whose two endpoints were exported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.labels import has_label
from riverbed.operators import communities, graph, learn, money, patterns, rings
from riverbed.operators.components import connected_components
from riverbed.session import materialize, work_dir
from riverbed.sources.tables import SCHEMAS, has_table, read_graph_edges, read_graph_nodes, table_path


def load_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) cleaned: deduplicated, label sets normalised, dangling edges removed.

    Read as they are from a folder that :func:`store_graph` wrote, else cleaned from the exports.
    """
    if has_table(spark, base_dir, "clean_edges"):
        return (spark.read.schema(SCHEMAS["graph_nodes"]).parquet(table_path(base_dir, "clean_nodes")),
                spark.read.schema(SCHEMAS["graph_edges"]).parquet(table_path(base_dir, "clean_edges")))
    exported = read_graph_nodes(spark, base_dir)
    # Endpoints are looked up in the export itself, of which that reads the ids only.
    return graph.clean_nodes(exported), graph.clean_edges(read_graph_edges(spark, base_dir), exported)


def store_graph(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Clean the exports once and store them in ``out_dir``, which other graph jobs take as their folder of tables."""
    nodes, edges = load_graph(spark, base_dir)
    graph.write_table(nodes.select("id", "labels", "name", "amount", "created_at"), table_path(out_dir, "clean_nodes"))
    graph.write_table(edges.select("id", "src", "dst", "type", "created_at"), table_path(out_dir, "clean_edges"))
    return out_dir


def node_count(spark, base_dir):
    """Number of distinct node ids in the node export (0 for an empty export)."""
    if has_table(spark, base_dir, "clean_edges"):
        return graph.count_nodes(load_graph(spark, base_dir)[0])
    return graph.count_nodes(read_graph_nodes(spark, base_dir))


def edge_count(spark, base_dir):
    """Number of distinct relationships whose two endpoints were exported."""
    _, edges = load_graph(spark, base_dir)
    return graph.count_edges(edges)


def label_set_counts(spark, base_dir):
    """Nodes per whole label set (sorted, distinct), the graph profile's label breakdown."""
    return graph.label_set_counts(load_graph(spark, base_dir)[0])


def edge_type_counts(spark, base_dir):
    """Relationships per type, ordered by count."""
    _, edges = load_graph(spark, base_dir)
    return graph.edge_type_counts(edges)


def user_nodes(spark, base_dir, label: str = "User", preview: bool = True):
    """Nodes with ``label`` and their properties; ``preview`` prints the first 20 rows."""
    result = graph.nodes_by_label(load_graph(spark, base_dir)[0], label)
    if preview:
        result = materialize(result, "user_nodes")
        result.show(20)
    return result


def nodes_with_labels(spark, base_dir, all_of=("Client", "FirstPartyFraudster"), none_of=()):
    """Nodes carrying every label of ``all_of`` and none of ``none_of``, with sorted labels and name."""
    return graph.nodes_with_labels(load_graph(spark, base_dir)[0], all_of, none_of)


def graph_schema(spark, base_dir):
    """Label-level summary: which node labels connect through which relationship types."""
    nodes, edges = load_graph(spark, base_dir)
    return graph.graph_schema(nodes, edges)


def node_degrees(spark, base_dir):
    """Out-degree and in-degree of every node, nodes without edges included."""
    nodes, edges = load_graph(spark, base_dir)
    return graph.node_degrees(nodes, edges)


def top_hubs(spark, base_dir, k: int = 20):
    """The ``k`` nodes with most incident relationships, to spot hubs such as busy merchants."""
    nodes, edges = load_graph(spark, base_dir)
    return graph.top_hubs(nodes, edges, k)


def transaction_amounts_by_type(spark, base_dir):
    """Count, sum, mean, min and max of transaction amounts per transaction type."""
    return graph.transaction_amounts_by_type(load_graph(spark, base_dir)[0])


def two_hop_path_counts(spark, base_dir):
    """Two-edge paths through every node counted per pair of edge types (the volume behind path queries)."""
    _, edges = load_graph(spark, base_dir)
    return graph.two_hop_path_counts(edges)


def dangling_edges(spark, base_dir):
    """Quarantine view: relationships pointing at node ids absent from the node export."""
    return graph.dangling_edges(read_graph_edges(spark, base_dir), read_graph_nodes(spark, base_dir))


def graph_nodes_clean(spark, base_dir, out_dir: str | None = None):
    """Write the cleaned node table and return it as read back from storage."""
    out = out_dir or work_dir(spark, "graph_nodes_clean")
    nodes = graph.clean_nodes(read_graph_nodes(spark, base_dir)).select(
        "id", "labels", "name", "amount", "created_at")
    graph.write_table(nodes, f"{out}/nodes")
    return spark.read.parquet(f"{out}/nodes")


def graph_edges_clean(spark, base_dir, out_dir: str | None = None):
    """Write the cleaned edge table and the dangling-edge quarantine; return the edge table."""
    out = out_dir or work_dir(spark, "graph_edges_clean")
    raw_nodes = read_graph_nodes(spark, base_dir)
    raw_edges = read_graph_edges(spark, base_dir)
    edges = graph.clean_edges(raw_edges, raw_nodes).select("id", "src", "dst", "type", "created_at")
    graph.write_table(edges, f"{out}/edges")
    graph.write_table(graph.dangling_edges(raw_edges, raw_nodes), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def projected_ring_edges(spark, base_dir, out_dir: str | None = None):
    """Write the client projection (nodes and links) and return its links."""
    out = out_dir or work_dir(spark, "projected_ring_edges")
    nodes, edges = load_graph(spark, base_dir)
    clients, links = rings.project_clients(nodes, edges)
    graph.write_table(clients, f"{out}/clients")
    graph.write_table(links, f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def fraud_transaction_types(spark, base_dir, show: bool = True):
    """Fraud paths per transaction label; ``show`` prints them by frequency, untruncated."""
    nodes, edges = load_graph(spark, base_dir)
    result = patterns.fraud_transaction_types(nodes, edges)
    if show:
        result = materialize(result, "fraud_transaction_types").orderBy(F.desc("frequency"), "transactionType")
        result.show(result.count(), truncate=False)
    return result


def second_degree_fraud_contacts(spark, base_dir):
    """Honest clients sharing a transaction with first-party fraudsters, with counts of both."""
    nodes, edges = load_graph(spark, base_dir)
    return patterns.second_degree_fraud_contacts(nodes, edges)


def fraud_exposed_merchants(spark, base_dir):
    """Merchants paid by transactions that first-party fraudsters performed, with count and amount."""
    nodes, edges = load_graph(spark, base_dir)
    return patterns.fraud_exposed_merchants(nodes, edges)


def distinct_payers_approx(spark, base_dir):
    """Estimated number of distinct paying clients per merchant (HyperLogLog++, 1% standard error)."""
    nodes, edges = load_graph(spark, base_dir)
    return patterns.distinct_payers_approx(nodes, edges)


def _rings(spark, base_dir, components_path: str | None = None):
    """The cleaned graph, its client projection and the ring of every client.

    With ``components_path`` the rings are read from a table written earlier by
    :func:`weakly_connected_components` instead of being computed again, so a batch
    of ring reports over the same export pays for the component rounds once.
    """
    nodes, edges = load_graph(spark, base_dir)
    clients, links = rings.project_clients(nodes, edges)
    if components_path:
        components = spark.read.schema("nodeId BIGINT, componentId BIGINT").parquet(components_path)
    else:
        components = connected_components(clients, links)
    return nodes, edges, clients, links, components


def weakly_connected_components(spark, base_dir, out_dir: str | None = None):
    """Every client with its fraud ring: the smallest client id of its shared-identifier component.

    With ``out_dir`` the ring table is also written there, for the other ring jobs'
    ``components_path``.
    """
    components = _rings(spark, base_dir)[4]
    if out_dir:
        graph.write_table(components, out_dir)
        return spark.read.parquet(out_dir)
    return components


def component_sizes(spark, base_dir, components_path: str | None = None):
    """Number of clients in every fraud ring, single clients included."""
    return rings.component_sizes(_rings(spark, base_dir, components_path)[4])


def component_members(spark, base_dir, min_size: int = 1, components_path: str | None = None):
    """Member client ids of every fraud ring with at least ``min_size`` clients."""
    return rings.component_members(_rings(spark, base_dir, components_path)[4], min_size)


def fraud_rings_gt9(spark, base_dir, components_path: str | None = None):
    """Linked client pairs, both directions, inside fraud rings of more than 9 clients."""
    _, _, _, links, components = _rings(spark, base_dir, components_path)
    return rings.ring_pairs(components, links, 9)


def fraud_rings_gt10(spark, base_dir, components_path: str | None = None):
    """Linked client pairs, both directions, inside fraud rings of more than 10 clients."""
    _, _, _, links, components = _rings(spark, base_dir, components_path)
    return rings.ring_pairs(components, links, 10)


def fraud_ring_counts(spark, base_dir, thresholds=(9, 10), components_path: str | None = None):
    """How many fraud rings are larger than each threshold."""
    return rings.fraud_ring_counts(_rings(spark, base_dir, components_path)[4], thresholds)


def ring_summary(spark, base_dir, components_path: str | None = None):
    """Per fraud ring of two or more clients: size, fraudsters, links and money its members moved."""
    nodes, edges, _, links, components = _rings(spark, base_dir, components_path)
    return rings.ring_summary(nodes, components, links, edges)


def ring_triangles(spark, base_dir):
    """Triangles of shared-identifier links around each client, a density signal for rings."""
    nodes, edges = load_graph(spark, base_dir)
    clients, links = rings.project_clients(nodes, edges)
    return rings.ring_triangles(clients, links)


def shortest_hops_to_fraud(spark, base_dir):
    """Fewest shared-identifier links from every client to a first-party fraudster."""
    nodes, edges = load_graph(spark, base_dir)
    clients, links = rings.project_clients(nodes, edges)
    return rings.shortest_hops_to_fraud(clients, links)


def derived_identity_links(spark, base_dir):
    """Client pairs using a common email, phone or device, with how many they share."""
    nodes, edges = load_graph(spark, base_dir)
    return rings.derived_identity_links(nodes, edges)


def shared_identifier_usage(spark, base_dir):
    """Emails, phones and devices used by two or more clients."""
    nodes, edges = load_graph(spark, base_dir)
    return rings.shared_identifier_usage(nodes, edges)


def unsupported_shared_links(spark, base_dir):
    """Given shared-identifier links whose two clients use no identifier in common."""
    nodes, edges = load_graph(spark, base_dir)
    return rings.unsupported_shared_links(nodes, edges)


def pagerank_clients(spark, base_dir):
    """PageRank of every client over the graph of money transfers between clients."""
    nodes, edges = load_graph(spark, base_dir)
    clients = nodes.where(has_label("Client")).select("id")
    arcs = patterns.client_transfer_arcs(nodes, edges)
    return communities.pagerank(clients, arcs).select(F.col("id").alias("client_id"), "rank")


def label_propagation_communities(spark, base_dir, rounds: int = 5):
    """Community of every node after ``rounds`` rounds of synchronous label propagation."""
    nodes, edges = load_graph(spark, base_dir)
    return communities.label_propagation(nodes, edges, rounds)


def fraudster_classifier(spark, base_dir, components_path: str | None = None):
    """Score of every client as a likely first-party fraudster, trained without held-out labels."""
    nodes, edges, _, _, components = _rings(spark, base_dir, components_path)
    return learn.fraudster_scores(nodes, edges, components)


def ring_transfer_flows(spark, base_dir, components_path: str | None = None):
    """Transfers and amounts moved between fraud rings (and inside them)."""
    nodes, edges, _, _, components = _rings(spark, base_dir, components_path)
    return rings.ring_transfer_flows(nodes, edges, components)


def fraud_money_trail(spark, base_dir):
    """Clients that money from first-party fraudsters may have reached through chains of transfers."""
    return money.fraud_money_trail(*load_graph(spark, base_dir))


def client_statements(spark, base_dir):
    """Statement of account of every client: each transaction with the balance after it."""
    return money.client_statements(*load_graph(spark, base_dir))


def transfer_loops(spark, base_dir):
    """Money that returns to its sender through two to four client transfers in time order."""
    return money.transfer_loops(*load_graph(spark, base_dir))


def fraud_graph_report(spark, base_dir, out_dir: str | None = None, show: bool = True):
    """All questions of the fraud analysis in one table, answered from one stored clean graph.

    (question, item, count): connections between labels, node and relationship totals, label sets,
    relationship types, fraudster-transaction-client paths per label, and rings above 9 and 10 clients.
    ``show`` prints it, each question by count.
    """
    out = out_dir or work_dir(spark, "fraud_graph_report")
    nodes, edges = load_graph(spark, store_graph(spark, base_dir, out))
    rings_found = rings.fraud_ring_counts(materialize(rings.ring_components(nodes, edges), "components"))

    def answer(question: str, found: DataFrame, count: str, *item: str) -> DataFrame:
        name = F.col(item[0]) if item == ("Label",) else F.array(*[F.col(x).cast("string") for x in item]).cast("array<string>")
        return found.select(F.lit(question).alias("question"), name.alias("item"), F.col(count).alias("count"))

    answers = [answer("schema", graph.connection_counts(nodes, edges), "n_edges", "src_label", "type", "dst_label"),
               answer("nodes", graph.count_nodes(nodes), "TotalNodes"),
               answer("relationships", graph.count_edges(edges), "TotalRelationships"),
               answer("labels", graph.label_set_counts(nodes), "Count", "Label"),
               answer("types", graph.edge_type_counts(edges), "Count", "RelationshipType"),
               answer("fraud_transactions", patterns.fraud_transaction_types(nodes, edges), "frequency", "transactionType"),
               answer("rings", rings_found, "n_clusters", "threshold")]
    graph.write_table(reduce(DataFrame.unionByName, answers), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    if show:
        report.orderBy("question", F.desc("count"), "item").show(1000, truncate=False)
    return report
