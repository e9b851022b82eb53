"""Fraud rings: clients linked by shared identifiers, and the evidence behind the links.

The ring projection keeps nodes holding ``Client`` and ``SHARED_IDENTIFIERS`` edges
between two such clients. Rings are its weakly connected components, each named by
its smallest client id. Everything here is expressed on the projected edge list and
the component table; no job gathers a ring's members into one row except
:func:`component_members`, whose output is that list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.labels import has_any_label, has_label
from riverbed.operators.components import connected_components
from riverbed.operators.graph import CLEAN_GRAPH_CTES
from riverbed.operators.patterns import paid_to, performed_by
from riverbed.session import Rounds, checkpoint_root, materialize

LINK_TYPE = "SHARED_IDENTIFIERS"
IDENTIFIER_LABELS = ("Email", "Phone", "Device")
IDENTIFIER_EDGE_TYPES = ("HAS_EMAIL", "HAS_PHONE", "USES_DEVICE")


def project_clients(nodes: DataFrame, edges: DataFrame, link_type: str = LINK_TYPE,
                    label: str = "Client") -> tuple[DataFrame, DataFrame]:
    """The subgraph ring detection runs on: (client nodes, links between two clients)."""
    clients = nodes.where(has_label(label)).select("id", "labels", "name")
    ids = clients.select("id")
    links = (edges.where(F.col("type") == link_type)
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .select("id", "src", "dst"))
    return clients, links


PROJECTED_RING_EDGES_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
clients AS (SELECT id FROM clean_nodes WHERE list_contains(labels, 'Client'))
SELECT id, src, dst FROM clean_edges
WHERE type = 'SHARED_IDENTIFIERS' AND src IN (SELECT id FROM clients) AND dst IN (SELECT id FROM clients)
"""


def ring_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(nodeId, componentId) for every client."""
    clients, links = project_clients(nodes, edges)
    return connected_components(clients, links)


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("componentId").agg(F.count("*").alias("clusterSize"))


def component_members(components: DataFrame, min_size: int = 1) -> DataFrame:
    """Each component of at least ``min_size`` clients with its sorted member ids.

    The member list is the output itself, so it is gathered only after the size
    filter has removed the components that are not asked for.
    """
    sizes = component_sizes(components).where(F.col("clusterSize") >= min_size)
    return (components.join(sizes, "componentId")
            .groupBy("componentId", "clusterSize")
            .agg(F.sort_array(F.collect_list("nodeId")).alias("nodes")))


def ring_pairs(components: DataFrame, links: DataFrame, threshold: int) -> DataFrame:
    """Links inside rings of more than ``threshold`` clients, once in each direction.

    A self-loop gives one row, parallel links repeat. Both ends of a projected link
    are in the same component by construction, so one join on the source suffices.
    """
    big = (component_sizes(components).where(F.col("clusterSize") > threshold)
           .join(components, "componentId").select(F.col("nodeId").alias("src")))
    inside = links.join(big, "src", "left_semi")
    forward = inside.select(F.col("src").alias("client"), F.col("dst").alias("others"))
    backward = (inside.where(F.col("src") != F.col("dst"))
                .select(F.col("dst").alias("client"), F.col("src").alias("others")))
    return forward.unionByName(backward)


def fraud_ring_counts(components: DataFrame, thresholds: Iterable[int] = (9, 10)) -> DataFrame:
    """How many rings are strictly larger than each threshold (0 when none).

    One pass over the sizes computes every threshold's count; the thresholds are a
    parameter list, never data.
    """
    thresholds = list(thresholds)
    sizes = component_sizes(components)
    counts = sizes.agg(*[F.count_if(F.col("clusterSize") > t).alias(f"t{i}")
                         for i, t in enumerate(thresholds)])
    stacked = F.array(*[F.struct(F.lit(t).cast("int").alias("threshold"),
                                 F.col(f"t{i}").cast("bigint").alias("n_clusters"))
                        for i, t in enumerate(thresholds)])
    return counts.select(F.inline(stacked))


def ring_summary(nodes: DataFrame, components: DataFrame, links: DataFrame,
                 edges: DataFrame) -> DataFrame:
    """Rings of at least two clients: size, fraudsters, links and money moved."""
    members = components.join(
        nodes.select(F.col("id").alias("nodeId"), has_label("FirstPartyFraudster").alias("fraud")),
        "nodeId")
    base = (members.groupBy("componentId")
            .agg(F.count("*").alias("clusterSize"), F.count_if("fraud").alias("n_fraudsters"))
            .where(F.col("clusterSize") >= 2))
    n_links = (links.join(components.select(F.col("nodeId").alias("src"), "componentId"), "src")
               .groupBy("componentId").agg(F.count("*").alias("n_links")))
    transactions = nodes.where(has_label("Transaction")).select(F.col("id").alias("dst"), "amount")
    moved = (edges.where(F.col("type") == "PERFORMED").select("src", "dst")
             .join(components.select(F.col("nodeId").alias("src"), "componentId"), "src")
             .join(transactions, "dst")
             .select("componentId", "dst", "amount").distinct()
             .groupBy("componentId").agg(F.sum("amount").alias("total_amount")))
    return (base.join(n_links, "componentId", "left").join(moved, "componentId", "left")
            .select("componentId", "clusterSize", "n_fraudsters",
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))


def ring_triangles(clients: DataFrame, links: DataFrame) -> DataFrame:
    """Triangles of the simple undirected client graph around each client.

    Edges are oriented from lower to higher (degree, id), so every node has at most
    O(sqrt(m)) out-neighbours and the wedge join is bounded even around hubs
    (Suri and Vassilvitskii, *Counting Triangles and the Curse of the Last Reducer*).
    Each triangle is found once and credited to its three corners.
    """
    simple = (links.where(F.col("src") != F.col("dst"))
              .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
              .distinct())
    degree = (simple.select(F.col("u").alias("n")).unionByName(simple.select(F.col("v").alias("n")))
              .groupBy("n").agg(F.count("*").alias("d")))
    rank_u = degree.select(F.col("n").alias("u"), F.col("d").alias("du"))
    rank_v = degree.select(F.col("n").alias("v"), F.col("d").alias("dv"))
    ranked = simple.join(rank_u, "u").join(rank_v, "v")
    u_first = F.struct("du", "u") < F.struct("dv", "v")
    oriented = ranked.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
                             F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"))
    ab = oriented.select("a", F.col("b").alias("x"))
    ac = oriented.select("a", F.col("b").alias("y"))
    wedges = ab.join(ac, "a").where(F.col("x") < F.col("y"))
    closing = simple.select(F.col("u").alias("lo"), F.col("v").alias("hi"))
    triangles = (wedges.select("a", F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi"))
                 .join(closing, ["lo", "hi"], "left_semi"))
    corners = (triangles.select(F.col("a").alias("client_id"))
               .unionByName(triangles.select(F.col("lo").alias("client_id")))
               .unionByName(triangles.select(F.col("hi").alias("client_id")))
               .groupBy("client_id").agg(F.count("*").alias("triangles")))
    return (clients.select(F.col("id").alias("client_id")).join(corners, "client_id", "left")
            .select("client_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


RING_TRIANGLES_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
clients AS (SELECT id FROM clean_nodes WHERE list_contains(labels, 'Client')),
adj AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM clean_edges
        WHERE type = 'SHARED_IDENTIFIERS' AND src <> dst
          AND src IN (SELECT id FROM clients) AND dst IN (SELECT id FROM clients)),
tri AS (SELECT a.u AS x, a.v AS y, b.v AS z FROM adj a JOIN adj b ON b.u = a.v JOIN adj c ON c.u = a.u AND c.v = b.v),
corners AS (SELECT x AS c FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
SELECT id AS client_id, (SELECT count(*) FROM corners WHERE c = id) AS triangles FROM clients
"""


def shortest_hops_to_fraud(clients: DataFrame, links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Fewest links from every client to a first-party fraudster (multi-source BFS).

    The frontier starts at all fraudsters and grows by one hop per round until it is
    empty, so the answer is exact for paths of any length. The settled distances and
    the frontier are written to the shared checkpoint folder every round; neither is
    ever collected.
    """
    spark = clients.sparkSession
    checkpoint_root(spark)
    adjacency = materialize(
        links.where(F.col("src") != F.col("dst"))
        .select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(links.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .distinct(), "hops_adjacency")
    settled_rounds = Rounds(spark, "hops_settled")
    frontier_rounds = Rounds(spark, "hops_frontier")
    settled = settled_rounds.keep(clients.where(has_label("FirstPartyFraudster"))
                                  .select(F.col("id").alias("node"), F.lit(0).alias("hops")))
    frontier = settled
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        if max_rounds is not None and hops > max_rounds:
            raise RuntimeError(f"shortest hops did not finish in {max_rounds} rounds")
        reached = (frontier.select(F.col("node").alias("a")).join(adjacency, "a")
                   .select(F.col("b").alias("node")).distinct()
                   .join(settled, "node", "left_anti")
                   .select("node", F.lit(hops).alias("hops")))
        frontier = frontier_rounds.keep(reached)
        settled = settled_rounds.keep(settled.unionByName(frontier))
    return (clients.select(F.col("id").alias("client_id"))
            .join(settled.withColumnRenamed("node", "client_id"), "client_id", "left")
            .select("client_id", F.col("hops").cast("int").alias("hops")))


SHORTEST_HOPS_TO_FRAUD_SQL = f"""
WITH RECURSIVE {CLEAN_GRAPH_CTES},
clients AS (SELECT id, labels FROM clean_nodes WHERE list_contains(labels, 'Client')),
links AS (SELECT src AS a, dst AS b FROM clean_edges
          WHERE type = 'SHARED_IDENTIFIERS' AND src IN (SELECT id FROM clients) AND dst IN (SELECT id FROM clients)
          UNION SELECT dst, src FROM clean_edges
          WHERE type = 'SHARED_IDENTIFIERS' AND src IN (SELECT id FROM clients) AND dst IN (SELECT id FROM clients)),
bfs(node, hops) USING KEY (node) AS (
  SELECT id, 0 FROM clients WHERE list_contains(labels, 'FirstPartyFraudster')
  UNION
  SELECT l.b, min(r.hops) + 1 FROM recurring.bfs r JOIN links l ON l.a = r.node
  WHERE l.b NOT IN (SELECT node FROM recurring.bfs) GROUP BY l.b)
SELECT c.id AS client_id, CAST(b.hops AS INTEGER) AS hops FROM clients c LEFT JOIN bfs b ON b.node = c.id
"""


def identifier_usage(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct (client, identifier) pairs: a client's HAS_EMAIL / HAS_PHONE / USES_DEVICE edges."""
    clients = nodes.where(has_label("Client")).select(F.col("id").alias("src"))
    identifiers = nodes.where(has_any_label(IDENTIFIER_LABELS)).select(F.col("id").alias("dst"))
    return (edges.where(F.col("type").isin(*IDENTIFIER_EDGE_TYPES))
            .join(clients, "src", "left_semi").join(identifiers, "dst", "left_semi")
            .select(F.col("src").alias("client"), F.col("dst").alias("identifier"))
            .distinct())


USES_CTE = """
uses AS (
  SELECT DISTINCT e.src AS client, e.dst AS identifier
  FROM clean_edges e JOIN clean_nodes c ON c.id = e.src JOIN clean_nodes i ON i.id = e.dst
  WHERE e.type IN ('HAS_EMAIL', 'HAS_PHONE', 'USES_DEVICE') AND list_contains(c.labels, 'Client')
    AND (list_contains(i.labels, 'Email') OR list_contains(i.labels, 'Phone') OR list_contains(i.labels, 'Device')))
"""


def shared_identifier_usage(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Identifiers used by at least two distinct clients, with their kind and value."""
    counts = (identifier_usage(nodes, edges).groupBy("identifier")
              .agg(F.count("*").alias("n_clients")).where(F.col("n_clients") >= 2))
    kinds = nodes.select(
        F.col("id").alias("identifier"),
        F.array_join(F.sort_array(F.array_intersect(
            F.array_distinct("labels"), F.array(*[F.lit(x) for x in IDENTIFIER_LABELS]))), ":").alias("kind"),
        F.col("name").alias("value"))
    return counts.join(kinds, "identifier").select(
        F.col("identifier").alias("identifier_id"), "kind", "value", "n_clients")


SHARED_IDENTIFIER_USAGE_SQL = f"""
WITH {CLEAN_GRAPH_CTES}, {USES_CTE}
SELECT u.identifier AS identifier_id,
       array_to_string(list_sort(list_filter(n.labels, lambda x: x IN ('Email', 'Phone', 'Device'))), ':') AS kind,
       n.name AS value, count(*) AS n_clients
FROM uses u JOIN clean_nodes n ON n.id = u.identifier
GROUP BY u.identifier, n.labels, n.name HAVING count(*) >= 2
"""


def derived_identity_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Client pairs that use a common identifier, with how many they share.

    The pairs are the output, so the self-join on the identifier emits exactly one
    row per (pair, shared identifier) and nothing more; adaptive skew handling splits
    an identifier that very many clients use.
    """
    uses = identifier_usage(nodes, edges)
    a = uses.select(F.col("client").alias("client_a"), "identifier")
    b = uses.select(F.col("client").alias("client_b"), "identifier")
    return (a.join(b, "identifier").where(F.col("client_a") < F.col("client_b"))
            .groupBy("client_a", "client_b").agg(F.count("*").alias("n_shared")))


DERIVED_IDENTITY_LINKS_SQL = f"""
WITH {CLEAN_GRAPH_CTES}, {USES_CTE}
SELECT a.client AS client_a, b.client AS client_b, count(*) AS n_shared
FROM uses a JOIN uses b ON a.identifier = b.identifier AND a.client < b.client
GROUP BY 1, 2
"""


def unsupported_shared_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Shared-identifier links between two different clients that use no identifier in common.

    Each link is expanded only by the identifiers of its source client and checked
    against the target's usage with a semi-join; no client pairs are enumerated.
    """
    _, links = project_clients(nodes, edges)
    links = links.where(F.col("src") != F.col("dst"))
    uses = identifier_usage(nodes, edges)
    supported = (links.join(uses.select(F.col("client").alias("src"), "identifier"), "src")
                 .join(uses.select(F.col("client").alias("dst"), "identifier"), ["dst", "identifier"],
                       "left_semi")
                 .select("id").distinct())
    return links.join(supported, "id", "left_anti").select("id", "src", "dst")


UNSUPPORTED_SHARED_LINKS_SQL = f"""
WITH {CLEAN_GRAPH_CTES}, {USES_CTE},
clients AS (SELECT id FROM clean_nodes WHERE list_contains(labels, 'Client'))
SELECT e.id, e.src, e.dst FROM clean_edges e
WHERE e.type = 'SHARED_IDENTIFIERS' AND e.src <> e.dst
  AND e.src IN (SELECT id FROM clients) AND e.dst IN (SELECT id FROM clients)
  AND NOT EXISTS (SELECT 1 FROM uses a JOIN uses b ON a.identifier = b.identifier
                  WHERE a.client = e.src AND b.client = e.dst)
"""



# DuckDB reference for ring membership: reachability over undirected client links,
# each client named by the smallest id it reaches.
COMPONENT_CTES = f"""
{CLEAN_GRAPH_CTES},
clients AS (SELECT id, labels FROM clean_nodes WHERE list_contains(labels, 'Client')),
links AS (SELECT id, src, dst FROM clean_edges
          WHERE type = 'SHARED_IDENTIFIERS' AND src IN (SELECT id FROM clients) AND dst IN (SELECT id FROM clients)),
und AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
reach(id, root) AS (SELECT id, id FROM clients UNION SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.id),
components AS (SELECT id AS nodeId, min(root) AS componentId FROM reach GROUP BY id),
sizes AS (SELECT componentId, count(*) AS clusterSize FROM components GROUP BY componentId)
"""

WEAKLY_CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {COMPONENT_CTES} SELECT nodeId, componentId FROM components"

COMPONENT_SIZES_SQL = f"WITH RECURSIVE {COMPONENT_CTES} SELECT componentId, clusterSize FROM sizes"

COMPONENT_MEMBERS_SQL = f"""
WITH RECURSIVE {COMPONENT_CTES}
SELECT c.componentId, s.clusterSize, list_sort(list(c.nodeId)) AS nodes
FROM components c JOIN sizes s USING (componentId) GROUP BY c.componentId, s.clusterSize
"""

RING_PAIRS_TEMPLATE = """
WITH RECURSIVE {ctes},
big AS (SELECT c.nodeId FROM components c JOIN sizes s USING (componentId) WHERE s.clusterSize > {threshold})
SELECT src AS client, dst AS others FROM links WHERE src IN (SELECT nodeId FROM big)
UNION ALL
SELECT dst, src FROM links WHERE src IN (SELECT nodeId FROM big) AND src <> dst
"""

FRAUD_RINGS_GT9_SQL = RING_PAIRS_TEMPLATE.format(ctes=COMPONENT_CTES, threshold=9)

FRAUD_RINGS_GT10_SQL = RING_PAIRS_TEMPLATE.format(ctes=COMPONENT_CTES, threshold=10)

FRAUD_RING_COUNTS_SQL = f"""
WITH RECURSIVE {COMPONENT_CTES}
SELECT CAST(t.threshold AS INTEGER) AS threshold, count(s.componentId) AS n_clusters
FROM (VALUES (9), (10)) AS t(threshold) LEFT JOIN sizes s ON s.clusterSize > t.threshold
GROUP BY t.threshold
"""

RING_SUMMARY_SQL = f"""
WITH RECURSIVE {COMPONENT_CTES},
members AS (SELECT c.componentId, c.nodeId, list_contains(n.labels, 'FirstPartyFraudster') AS fraud
            FROM components c JOIN clean_nodes n ON n.id = c.nodeId),
moved AS (
  SELECT componentId, sum(amount) AS total_amount FROM (
    SELECT DISTINCT c.componentId, t.id, t.amount
    FROM clean_edges e JOIN components c ON c.nodeId = e.src JOIN clean_nodes t ON t.id = e.dst
    WHERE e.type = 'PERFORMED' AND list_contains(t.labels, 'Transaction')) x GROUP BY componentId)
SELECT m.componentId, count(*) AS clusterSize, count(*) FILTER (WHERE fraud) AS n_fraudsters,
       (SELECT count(*) FROM links l JOIN components c ON c.nodeId = l.src WHERE c.componentId = m.componentId) AS n_links,
       coalesce((SELECT total_amount FROM moved v WHERE v.componentId = m.componentId), 0.0) AS total_amount
FROM members m GROUP BY m.componentId HAVING count(*) >= 2
"""


def ring_transfer_flows(nodes: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """Money moved between fraud rings through client-to-client transfers.

    A transfer is a transaction performed by client a and paid to client b; it is
    counted once per (payer ring, payee ring) with its amount (null amounts add
    nothing). Flows inside one ring have equal ring ids.
    """
    ring = components.select(F.col("nodeId").alias("client"), F.col("componentId").alias("ring"))
    payers = performed_by(nodes, edges).join(ring.withColumnRenamed("client", "payer"), "payer")
    payees = paid_to(nodes, edges, "Client").join(ring.withColumnRenamed("client", "payee"), "payee")
    flows = (payers.select("t", F.col("ring").alias("from_ring"))
             .join(payees.select("t", F.col("ring").alias("to_ring")), "t")
             .distinct()
             .join(nodes.select(F.col("id").alias("t"), "amount"), "t"))
    return flows.groupBy("from_ring", "to_ring").agg(
        F.count("*").alias("n_transfers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


RING_TRANSFER_FLOWS_SQL = f"""
WITH RECURSIVE {COMPONENT_CTES},
transfers AS (
  SELECT DISTINCT t.id AS t, ca.componentId AS from_ring, cb.componentId AS to_ring, t.amount
  FROM clean_edges p JOIN clean_nodes t ON t.id = p.dst JOIN clean_edges e ON e.src = t.id
       JOIN components ca ON ca.nodeId = p.src JOIN components cb ON cb.nodeId = e.dst
  WHERE p.type = 'PERFORMED' AND e.type = 'TO' AND list_contains(t.labels, 'Transaction'))
SELECT from_ring, to_ring, count(*) AS n_transfers, coalesce(sum(amount), 0.0) AS total_amount
FROM transfers GROUP BY from_ring, to_ring
"""


# All questions of the fraud graph report: (question, item, count).
FRAUD_GRAPH_REPORT_SQL = f"""
WITH RECURSIVE {COMPONENT_CTES},
ends AS (SELECT id, src AS a, dst AS b FROM clean_edges UNION ALL SELECT id, dst, src FROM clean_edges WHERE src <> dst),
node_labels AS (SELECT id, unnest(labels) AS label FROM clean_nodes)
SELECT 'schema' AS question, [s.label, e.type, d.label] AS item, count(*) AS count
FROM clean_edges e JOIN node_labels s ON s.id = e.src JOIN node_labels d ON d.id = e.dst GROUP BY s.label, e.type, d.label
UNION ALL SELECT 'nodes', [], count(*) FROM clean_nodes
UNION ALL SELECT 'relationships', [], count(*) FROM clean_edges
UNION ALL SELECT 'labels', labels, count(*) FROM clean_nodes GROUP BY labels
UNION ALL SELECT 'types', [type], count(*) FROM clean_edges GROUP BY type
UNION ALL
SELECT 'fraud_transactions', [label], count(*) FROM (
  SELECT unnest(t.labels) AS label
  FROM clean_nodes f JOIN ends r1 ON r1.a = f.id JOIN clean_nodes t ON t.id = r1.b
       JOIN ends r2 ON r2.a = t.id AND r2.id <> r1.id JOIN clean_nodes c ON c.id = r2.b
  WHERE list_contains(f.labels, 'Client') AND list_contains(f.labels, 'FirstPartyFraudster') AND list_contains(t.labels, 'Transaction')
    AND list_contains(c.labels, 'Client') AND NOT list_contains(c.labels, 'FirstPartyFraudster')) GROUP BY label
UNION ALL
SELECT 'rings', [CAST(t.threshold AS VARCHAR)], count(s.componentId)
FROM (VALUES (9), (10)) AS t(threshold) LEFT JOIN sizes s ON s.clusterSize > t.threshold GROUP BY t.threshold
"""
