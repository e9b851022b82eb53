"""Money moved between clients: where it may have come from, and where it returns.

A transfer is a transaction that one client performed and another received. Jobs here follow
transfers in time order. Money only moves on after it arrived, so a chain of transfers counts if
each is later than the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.labels import has_label
from riverbed.operators.graph import CLEAN_GRAPH_CTES
from riverbed.session import materialize, work_dir

TRANSFERS_CTE = f"""{CLEAN_GRAPH_CTES},
clients AS (SELECT id, list_contains(labels, 'FirstPartyFraudster') AS fraud FROM clean_nodes WHERE list_contains(labels, 'Client')),
transfers AS (
  SELECT DISTINCT t.id AS t, a.id AS a, b.id AS b, t.created_at AS moved_at, t.amount, a.fraud AS a_fraud, b.fraud AS b_fraud
  FROM clean_nodes t JOIN clean_edges p ON p.dst = t.id AND p.type = 'PERFORMED' JOIN clients a ON a.id = p.src
       JOIN clean_edges r ON r.src = t.id AND r.type = 'TO' JOIN clients b ON b.id = r.dst
  WHERE list_contains(t.labels, 'Transaction') AND t.created_at IS NOT NULL AND a.id <> b.id)"""


def client_transfers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(t, a, b, moved_at, amount, a_fraud, b_fraud): transaction ``t`` moved money from client ``a`` to ``b``.

    Parallel edges make one transfer; transactions without a time make none. The last two columns
    tell first-party fraudsters.
    """
    transactions = nodes.where(has_label("Transaction") & F.col("created_at").isNotNull()).select(
        F.col("id").alias("t"), F.col("created_at").alias("moved_at"), "amount")
    clients = nodes.where(has_label("Client")).select("id", has_label("FirstPartyFraudster").alias("fraud"))

    def ends(kind: str, transaction: str, client: str, name: str) -> DataFrame:
        found = edges.where(F.col("type") == kind).select(F.col(transaction).alias("t"), F.col(client).alias("id")).distinct()
        return found.join(clients, "id").select("t", F.col("id").alias(name), F.col("fraud").alias(f"{name}_fraud"))

    return (ends("PERFORMED", "dst", "src", "a").join(ends("TO", "src", "dst", "b"), "t").where("a <> b")
            .join(transactions, "t").select("t", "a", "b", "moved_at", "amount", "a_fraud", "b_fraud"))


def tainted_arrivals(transfers: DataFrame) -> DataFrame:
    """The earliest time that money from a fraudster may have reached each other client: (client, reached_at).

    Each round passes on what clients received earlier than known before, and writes only those
    clients, until there are none. The number of rounds is that of the longest chain that
    brings a client's time forward.
    """
    spark = transfers.sparkSession
    folder = work_dir(spark, "arrivals")
    honest = transfers.where("NOT b_fraud")
    moves = honest.where("NOT a_fraud").select("a", "b", "moved_at")
    earlier = honest.where("a_fraud").groupBy(F.col("b").alias("client")).agg(F.min("moved_at").alias("reached_at"))
    schema = earlier.schema
    number = 0
    while True:
        earlier.write.parquet(f"{folder}/round={number}")
        arrivals = (spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/round=*")
                    .groupBy("client").agg(F.min("reached_at").alias("reached_at")))
        latest = spark.read.schema(schema).parquet(f"{folder}/round={number}")
        if latest.isEmpty():
            return arrivals
        passed = (moves.join(latest, F.col("a") == F.col("client")).where("moved_at > reached_at")
                  .groupBy("b").agg(F.min("moved_at").alias("moved_at")))
        earlier = (passed.join(arrivals, F.col("b") == F.col("client"), "left").where("reached_at IS NULL OR moved_at < reached_at")
                   .select(F.col("b").alias("client"), F.col("moved_at").alias("reached_at")))
        number += 1


def fraud_money_trail(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Clients that money from first-party fraudsters may have reached, when first, and how much.

    A transfer is tainted if its sender is a fraudster or received a tainted one at an earlier time.
    Returns (client_id, first_reached_at, n_transactions, amount) for clients that are no
    fraudsters; transactions count once, and unknown amounts as nothing.
    """
    transfers = materialize(client_transfers(nodes, edges), "transfers")
    arrivals = tainted_arrivals(transfers).select(F.col("client").alias("a"), "reached_at")
    tainted = (transfers.where("NOT b_fraud").join(arrivals, "a", "left").where("a_fraud OR moved_at > reached_at")
               .select("b", "t", "moved_at", "amount").distinct())
    return tainted.groupBy(F.col("b").alias("client_id")).agg(
        F.min("moved_at").alias("first_reached_at"), F.count("*").alias("n_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))


FRAUD_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE {TRANSFERS_CTE},
tainted AS (
  SELECT t, b, moved_at, amount, b_fraud FROM transfers WHERE a_fraud
  UNION
  SELECT n.t, n.b, n.moved_at, n.amount, n.b_fraud FROM tainted p JOIN transfers n ON n.a = p.b AND n.moved_at > p.moved_at)
SELECT b AS client_id, min(moved_at) AS first_reached_at, count(*) AS n_transactions, coalesce(sum(amount), 0.0) AS amount
FROM tainted WHERE NOT b_fraud GROUP BY b
"""


def client_statements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every transaction of every client, with the balance after it: what came in less what went out.

    Returns (client_id, transaction_id, booked_at, change_cents, balance_cents). A client pays for
    what it performs, unless that is a deposit, and gets what it receives. Balances start at nothing;
    transactions without a time or a finite amount don't count. Balances add up within each hour
    first, so that no task orders all transactions of a busy client.
    """
    amount = F.col("amount")
    finite = amount.isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    transactions = nodes.where(has_label("Transaction") & F.col("created_at").isNotNull() & finite).select(
        F.col("id").alias("transaction_id"), F.col("created_at").alias("booked_at"), F.round(amount * 100).cast("bigint").alias("cents"),
        has_label("Deposit").alias("deposit"))
    clients = nodes.where(has_label("Client")).select(F.col("id").alias("client_id"))
    performed = edges.where("type = 'PERFORMED'").select(F.col("src").alias("client_id"), F.col("dst").alias("transaction_id"), F.lit(True).alias("performed"))
    received = edges.where("type = 'TO'").select(F.col("dst").alias("client_id"), F.col("src").alias("transaction_id"), F.lit(False).alias("performed"))
    change = F.when(F.col("performed") & ~F.col("deposit"), -F.col("cents")).otherwise(F.col("cents"))
    booked = (performed.unionByName(received).distinct().join(clients, "client_id", "left_semi").join(transactions, "transaction_id")
              .groupBy("client_id", "transaction_id", "booked_at").agg(F.sum(change).alias("change_cents"))
              .withColumn("hour", F.date_trunc("hour", "booked_at")))
    booked = materialize(booked, "bookings")
    hours = Window.partitionBy("client_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (booked.groupBy("client_id", "hour").agg(F.sum("change_cents").alias("moved"))
               .select("client_id", "hour", F.coalesce(F.sum("moved").over(hours), F.lit(0)).alias("opening")))
    within = Window.partitionBy("client_id", "hour").orderBy("booked_at", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    return booked.withColumn("moved", F.sum("change_cents").over(within)).join(opening, ["client_id", "hour"]).select(
        "client_id", "transaction_id", "booked_at", "change_cents", (F.col("opening") + F.col("moved")).alias("balance_cents"))


CLIENT_STATEMENTS_SQL = f"""
WITH {CLEAN_GRAPH_CTES},
ends AS (
  SELECT src AS client_id, dst AS transaction_id, true AS performed FROM clean_edges WHERE type = 'PERFORMED'
  UNION SELECT dst, src, false FROM clean_edges WHERE type = 'TO'),
booked AS (
  SELECT e.client_id, e.transaction_id, t.created_at AS booked_at,
         sum(CASE WHEN e.performed AND NOT list_contains(t.labels, 'Deposit') THEN -1 ELSE 1 END * CAST(round(t.amount * 100) AS BIGINT))
           AS change_cents
  FROM ends e JOIN clean_nodes c ON c.id = e.client_id AND list_contains(c.labels, 'Client')
       JOIN clean_nodes t ON t.id = e.transaction_id AND list_contains(t.labels, 'Transaction')
  WHERE t.created_at IS NOT NULL AND isfinite(t.amount)
  GROUP BY ALL)
SELECT *, sum(change_cents) OVER (PARTITION BY client_id ORDER BY booked_at, transaction_id) AS balance_cents FROM booked
"""


def _ascents(times: list[Column]) -> Column:
    """How many times of a closed sequence are followed by a later one."""
    return reduce(Column.__add__, [(one < two).cast("int") for one, two in zip(times, [*times[1:], times[0]], strict=True)])


def transfer_loops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Money that returns to its sender through two to four transfers, each later than the one before.

    Every loop is put together at its busiest client, from the transfers that leave it and those that
    come back: one or two steps either way, which meet at the client opposite. So paths only ever
    run through clients less busy than their end, and a client with a third of all transfers is never
    in the middle of a path. Returns (transactions, clients, started_at, ended_at, min_amount), a
    row for each loop; transactions and their senders are in time order.
    """
    transfers = client_transfers(nodes, edges).select("t", "a", "b", "moved_at", "amount")
    transfers = materialize(transfers, "transfers")
    busy = (transfers.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
            .select("id", F.struct("n", "id").alias("rank")))
    ranked = materialize(transfers.join(busy.select(F.col("id").alias("a"), F.col("rank").alias("a_rank")), "a")
                         .join(busy.select(F.col("id").alias("b"), F.col("rank").alias("b_rank")), "b"), "transfers")
    step = F.struct("moved_at", "t", "a", "amount")
    # The top client is the start of ``out`` steps and the end of ``back`` steps.
    out = ranked.where("a_rank > b_rank").select(F.col("a").alias("top"), F.col("a_rank").alias("top_rank"), F.col("b").alias("middle"), step.alias("one"))
    back = ranked.where("b_rank > a_rank").select(F.col("b").alias("top"), F.col("b_rank").alias("top_rank"), F.col("a").alias("middle"), step.alias("last"))
    inner = ranked.select("a", "b", "a_rank", "b_rank", step.alias("next"))
    out_two = (out.join(inner, (F.col("middle") == F.col("a")) & (F.col("b_rank") < F.col("top_rank")))
               .select("top", "middle", F.col("b").alias("far"), "one", F.col("next").alias("two")).where("one.moved_at <> two.moved_at"))
    back_two = (back.join(inner, (F.col("middle") == F.col("b")) & (F.col("a_rank") < F.col("top_rank")))
                .select("top", F.col("middle").alias("beside"), F.col("a").alias("far"), F.col("next").alias("three"), "last")
                .where("three.moved_at <> last.moved_at"))

    def closed(found: DataFrame, names: list[str]) -> DataFrame:
        # In a loop all steps but one go forward in time; the one that doesn't leads to its start.
        return found.where(_ascents([F.col(name)["moved_at"] for name in names]) == len(names) - 1).select(
            F.array_sort(F.array(*names)).alias("steps"))

    loops = (closed(out.join(back.drop("top_rank"), ["top", "middle"]), ["one", "last"])
             .unionByName(closed(out_two.join(back.select("top", F.col("middle").alias("far"), "last"), ["top", "far"]), ["one", "two", "last"]))
             .unionByName(closed(out_two.join(back_two, ["top", "far"]).where("middle <> beside"), ["one", "two", "three", "last"])))
    return loops.select(
        F.col("steps.t").alias("transactions"), F.col("steps.a").alias("clients"), F.col("steps")[0]["moved_at"].alias("started_at"),
        F.element_at("steps", -1)["moved_at"].alias("ended_at"), F.array_min("steps.amount").alias("min_amount"))


TRANSFER_LOOPS_SQL = f"""
WITH {TRANSFERS_CTE},
steps AS (SELECT t, a, b, moved_at, amount FROM transfers)
SELECT [x.t, y.t] AS transactions, [x.a, y.a] AS clients, x.moved_at AS started_at, y.moved_at AS ended_at,
       least(x.amount, y.amount) AS min_amount
FROM steps x JOIN steps y ON y.a = x.b AND y.b = x.a AND y.moved_at > x.moved_at
UNION ALL
SELECT [x.t, y.t, z.t], [x.a, y.a, z.a], x.moved_at, z.moved_at, least(x.amount, y.amount, z.amount)
FROM steps x JOIN steps y ON y.a = x.b AND y.moved_at > x.moved_at AND y.b <> x.a
     JOIN steps z ON z.a = y.b AND z.b = x.a AND z.moved_at > y.moved_at
UNION ALL
SELECT [x.t, y.t, z.t, w.t], [x.a, y.a, z.a, w.a], x.moved_at, w.moved_at, least(x.amount, y.amount, z.amount, w.amount)
FROM steps x JOIN steps y ON y.a = x.b AND y.moved_at > x.moved_at AND y.b <> x.a
     JOIN steps z ON z.a = y.b AND z.moved_at > y.moved_at AND z.b <> x.a AND z.b <> y.a
     JOIN steps w ON w.a = z.b AND w.b = x.a AND w.moved_at > z.moved_at
"""
