"""Path patterns around transactions: fraudster -> transaction -> client and payments.

The pattern ``(f:Client:FirstPartyFraudster)-[e1]-(t:Transaction)-[e2]-(c:Client)``
with ``c`` not a fraudster is evaluated without materialising paths. Each
transaction's incident edges are classified by what sits at the other end, counted,
and the path count of a transaction is the product of its two counts. A hub
transaction therefore costs one row per incident edge, not one row per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.labels import has_label, has_labels
from riverbed.operators.graph import CLEAN_GRAPH_CTES, incidences

FRAUDSTER = ("Client", "FirstPartyFraudster")


def client_roles(nodes: DataFrame) -> DataFrame:
    """Clients tagged as fraudster (True) or honest client (False)."""
    return (nodes.where(has_label("Client"))
            .select(F.col("id").alias("other"),
                    has_label("FirstPartyFraudster").alias("is_fraudster")))


def transaction_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(t, edge id, other, is_fraudster) for every edge between a transaction and a client."""
    transactions = nodes.where(has_label("Transaction")).select(F.col("id").alias("node"))
    return (incidences(edges, with_other=True)
            .join(transactions, "node", "left_semi")
            .join(client_roles(nodes), "other")
            .select(F.col("node").alias("t"), "id", "other", "is_fraudster"))


def fraud_transaction_types(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of fraudster-transaction-client paths, counted once per label of the transaction.

    For each transaction t, f = its edges to fraudster clients and c = its edges to
    honest clients; the two ends can never be the same edge, so t lies on f * c paths.
    """
    per_tx = (transaction_ends(nodes, edges)
              .groupBy("t")
              .agg(F.count_if(F.col("is_fraudster")).alias("f"),
                   F.count_if(~F.col("is_fraudster")).alias("c"))
              .where((F.col("f") > 0) & (F.col("c") > 0))
              .select("t", (F.col("f") * F.col("c")).alias("paths")))
    labels = nodes.select(F.col("id").alias("t"), "labels")
    return (per_tx.join(labels, "t")
            .select(F.explode("labels").alias("transactionType"), "paths")
            .groupBy("transactionType").agg(F.sum("paths").cast("bigint").alias("frequency"))
            .orderBy(F.desc("frequency"), "transactionType"))


FRAUD_TRANSACTION_TYPES_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
und AS (SELECT id, src AS a, dst AS b FROM clean_edges
        UNION ALL SELECT id, dst, src FROM clean_edges WHERE src <> dst)
SELECT transactionType, count(*) AS frequency FROM (
  SELECT unnest(t.labels) AS transactionType
  FROM clean_nodes f JOIN und r1 ON r1.a = f.id JOIN clean_nodes t ON t.id = r1.b
       JOIN und r2 ON r2.a = t.id AND r2.id <> r1.id JOIN clean_nodes c ON c.id = r2.b
  WHERE list_contains(f.labels, 'Client') AND list_contains(f.labels, 'FirstPartyFraudster')
    AND list_contains(t.labels, 'Transaction')
    AND list_contains(c.labels, 'Client') AND NOT list_contains(c.labels, 'FirstPartyFraudster')) p
GROUP BY transactionType ORDER BY frequency DESC, transactionType
"""


def second_degree_fraud_contacts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Honest clients sharing a transaction with a fraudster: distinct fraudsters and transactions.

    Distinct (t, fraudster) and (t, client) pairs are formed first, so parallel edges
    never multiply the join; the join then yields one row per (client, t, fraudster).
    """
    ends = transaction_ends(nodes, edges).select("t", "other", "is_fraudster").distinct()
    frauds = ends.where(F.col("is_fraudster")).select("t", F.col("other").alias("f"))
    honest = ends.where(~F.col("is_fraudster")).select("t", F.col("other").alias("client_id"))
    contacts = honest.join(frauds, "t")
    return contacts.groupBy("client_id").agg(
        F.count_distinct("f").alias("n_fraudsters"),
        F.count_distinct("t").alias("n_transactions"))


SECOND_DEGREE_FRAUD_CONTACTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
und AS (SELECT id, src AS a, dst AS b FROM clean_edges
        UNION ALL SELECT id, dst, src FROM clean_edges WHERE src <> dst)
SELECT c.id AS client_id, count(DISTINCT f.id) AS n_fraudsters, count(DISTINCT t.id) AS n_transactions
FROM clean_nodes f JOIN und r1 ON r1.a = f.id JOIN clean_nodes t ON t.id = r1.b
     JOIN und r2 ON r2.a = t.id AND r2.id <> r1.id JOIN clean_nodes c ON c.id = r2.b
WHERE list_contains(f.labels, 'Client') AND list_contains(f.labels, 'FirstPartyFraudster')
  AND list_contains(t.labels, 'Transaction')
  AND list_contains(c.labels, 'Client') AND NOT list_contains(c.labels, 'FirstPartyFraudster')
GROUP BY c.id
"""


def performed_by(nodes: DataFrame, edges: DataFrame, payer_labels=("Client",)) -> DataFrame:
    """(payer, t): PERFORMED edges from a node with ``payer_labels`` to a transaction."""
    payers = nodes.where(has_labels(payer_labels)).select(F.col("id").alias("src"))
    transactions = nodes.where(has_label("Transaction")).select(F.col("id").alias("dst"))
    return (edges.where(F.col("type") == "PERFORMED")
            .join(payers, "src", "left_semi").join(transactions, "dst", "left_semi")
            .select(F.col("src").alias("payer"), F.col("dst").alias("t")))


def paid_to(nodes: DataFrame, edges: DataFrame, payee_label: str) -> DataFrame:
    """(t, payee): TO edges from a transaction to a node holding ``payee_label``."""
    payees = nodes.where(has_label(payee_label)).select(F.col("id").alias("dst"))
    transactions = nodes.where(has_label("Transaction")).select(F.col("id").alias("src"))
    return (edges.where(F.col("type") == "TO")
            .join(transactions, "src", "left_semi").join(payees, "dst", "left_semi")
            .select(F.col("src").alias("t"), F.col("dst").alias("payee")))


def fraud_exposed_merchants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merchants paid by transactions that first-party fraudsters performed."""
    fraud_tx = performed_by(nodes, edges, FRAUDSTER).select("t").distinct()
    paid = paid_to(nodes, edges, "Merchant").join(fraud_tx, "t", "left_semi").distinct()
    amounts = nodes.select(F.col("id").alias("t"), "amount")
    per_merchant = (paid.join(amounts, "t")
                    .groupBy(F.col("payee").alias("merchant_id"))
                    .agg(F.count("*").alias("n_transactions"),
                         F.coalesce(F.sum("amount"), F.lit(0.0)).alias("fraud_amount")))
    names = nodes.select(F.col("id").alias("merchant_id"), "name")
    return per_merchant.join(names, "merchant_id").select(
        "merchant_id", "name", "n_transactions", "fraud_amount")


FRAUD_EXPOSED_MERCHANTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
pay AS (
  SELECT DISTINCT m.id AS merchant_id, t.id AS t, t.amount
  FROM clean_edges p JOIN clean_nodes f ON f.id = p.src JOIN clean_nodes t ON t.id = p.dst
       JOIN clean_edges e ON e.src = t.id JOIN clean_nodes m ON m.id = e.dst
  WHERE p.type = 'PERFORMED' AND e.type = 'TO'
    AND list_contains(f.labels, 'Client') AND list_contains(f.labels, 'FirstPartyFraudster')
    AND list_contains(t.labels, 'Transaction') AND list_contains(m.labels, 'Merchant'))
SELECT p.merchant_id, m.name, count(*) AS n_transactions, coalesce(sum(p.amount), 0.0) AS fraud_amount
FROM pay p JOIN clean_nodes m ON m.id = p.merchant_id GROUP BY p.merchant_id, m.name
"""


def distinct_payers_approx(nodes: DataFrame, edges: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct paying clients per merchant.

    The sketch aggregates partially on every task, so hub merchants cost one sketch
    per task rather than one task holding all their payments. Sketches of few payers stay
    small; full ones have 2**``log_size`` registers and a standard error of about 0.8%.
    """
    payers = performed_by(nodes, edges, ("Client",))
    paid = paid_to(nodes, edges, "Merchant")
    return (paid.join(payers, "t")
            .groupBy(F.col("payee").alias("merchant_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("payer", log_size)).alias("n_payers_est")))


DISTINCT_PAYERS_EXACT_SQL = f"""
WITH {CLEAN_GRAPH_CTES}
SELECT m.id AS merchant_id, count(DISTINCT c.id) AS n_payers_est
FROM clean_edges p JOIN clean_nodes c ON c.id = p.src JOIN clean_nodes t ON t.id = p.dst
     JOIN clean_edges e ON e.src = t.id JOIN clean_nodes m ON m.id = e.dst
WHERE p.type = 'PERFORMED' AND e.type = 'TO' AND list_contains(c.labels, 'Client')
  AND list_contains(t.labels, 'Transaction') AND list_contains(m.labels, 'Merchant')
GROUP BY m.id
"""


def client_transfer_arcs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weighted arcs (a, b, w) between clients: one unit per transaction, however many
    parallel edges lead to and from it."""
    payers = performed_by(nodes, edges, ("Client",)).select("payer", "t").distinct()
    payees = paid_to(nodes, edges, "Client").select("t", "payee").distinct()
    return (payers.join(payees, "t")
            .groupBy(F.col("payer").alias("a"), F.col("payee").alias("b"))
            .agg(F.count("*").cast("double").alias("w")))
