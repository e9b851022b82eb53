"""Money trails and loops on small made-up graphs, and against SQL on the tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riverbed.operators import money
from riverbed.plans import graph_jobs
from riverbed.sources.tables import SCHEMAS
from tests.oracle import assert_same, duckdb_connection

START = dt.datetime(2026, 3, 1)


def graph(spark, transfers, fraudsters=()):
    """A graph of transfers (sender, receiver, minute, amount); transactions are numbered from 1000."""
    clients = {client for row in transfers for client in row[:2]}
    nodes = [(c, ["Client", "FirstPartyFraudster"] if c in fraudsters else ["Client"], None, None, None) for c in clients]
    edges = []
    for t, (a, b, minute, amount) in enumerate(transfers, 1000):
        nodes.append((t, ["Transaction", "Transfer"], None, amount, None if minute is None else START + dt.timedelta(minutes=minute)))
        edges += [(2 * t, a, t, "PERFORMED", None), (2 * t + 1, t, b, "TO", None)]
    return spark.createDataFrame(nodes, SCHEMAS["graph_nodes"]), spark.createDataFrame(edges, SCHEMAS["graph_edges"])


def minute(time):
    return (time - START).total_seconds() / 60


def trail(spark, transfers, fraudsters):
    return {r.client_id: (minute(r.first_reached_at), r.n_transactions, r.amount)
            for r in money.fraud_money_trail(*graph(spark, transfers, fraudsters)).collect()}


def test_trail_goes_on_at_later_times_only(spark):
    # 1 is a fraudster. 3 passes money on at the very time it arrives, 4 before it arrives.
    transfers = [(1, 2, 10, 5.0), (2, 3, 20, 4.0), (3, 4, 20, 3.0), (3, 5, 21, None), (5, 6, 15, 1.0), (2, 2, 30, 9.0), (5, 1, 40, 2.0),
                 (1, 7, None, 8.0)]
    assert trail(spark, transfers, {1}) == {2: (10, 1, 5.0), 3: (20, 1, 4.0), 5: (21, 1, 0.0)}


def test_an_earlier_arrival_found_late_taints_more(spark):
    # Directly 5 is reached at 50, through three others already at 4, before it sends on at 10.
    transfers = [(1, 5, 50, 1.0), (1, 2, 1, 1.0), (2, 3, 2, 1.0), (3, 4, 3, 1.0), (4, 5, 4, 1.0), (5, 6, 10, 7.0), (5, 6, 60, 2.0)]
    found = trail(spark, transfers, {1})
    assert found[5] == (4, 2, 2.0)
    assert found[6] == (10, 2, 9.0)


def test_no_fraudsters_or_transfers(spark):
    assert trail(spark, [(1, 2, 3, 4.0)], set()) == {}
    assert money.transfer_loops(*graph(spark, [])).count() == 0


def walked(transfers):
    """Loops found by walking on from every transfer."""
    rows = [(t, a, b, at, amount) for t, (a, b, at, amount) in enumerate(transfers, 1000) if at is not None and a != b]
    found = set()

    def walk(path):
        first, last = path[0], path[-1]
        if len(path) > 1 and last[2] == first[1]:
            amounts = [x[4] for x in path if x[4] is not None]
            found.add((tuple(x[0] for x in path), tuple(x[1] for x in path), min(amounts, default=None)))
        elif len(path) < 4:
            for row in rows:
                if row[1] == last[2] and row[3] > last[3] and row[1] not in [x[1] for x in path]:
                    walk([*path, row])

    for row in rows:
        walk([row])
    return found


@pytest.mark.parametrize("seed", range(3))
def test_loops_match_walking_every_path(spark, seed):
    rnd = random.Random(seed)
    # Client 1 takes part in half of all transfers; times repeat.
    transfers = [(1 if rnd.random() < .3 else rnd.randrange(1, 9), 1 if rnd.random() < .3 else rnd.randrange(1, 9),
                  rnd.choice([None, *range(40)]), rnd.choice([None, 1.0, 2.0, 3.0])) for _ in range(70)]
    rows = money.transfer_loops(*graph(spark, transfers)).collect()
    assert len(rows) == len({(*r.transactions, *r.clients) for r in rows})
    assert {(tuple(r.transactions), tuple(r.clients), r.min_amount) for r in rows} == walked(transfers)
    times = {t: at for t, (_, _, at, _) in enumerate(transfers, 1000)}
    assert all((minute(r.started_at), minute(r.ended_at)) == (times[r.transactions[0]], times[r.transactions[-1]]) for r in rows)


def test_no_paths_run_through_the_busiest_client(spark):
    # 400 clients pay one client, which pays 400 others: 160,000 paths, but two loops.
    transfers = [(i, 1, i, 1.0) for i in range(2, 402)] + [(1, i, 1000 + i, 1.0) for i in range(402, 802)] + [(402, 2, 5000, 1.0), (2, 1, 6000, 1.0)]
    assert sorted(r.clients for r in money.transfer_loops(*graph(spark, transfers)).collect()) == [[1, 402, 2], [2, 1, 402]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(graph_jobs.fraud_money_trail, money.FRAUD_MONEY_TRAIL_SQL), (graph_jobs.transfer_loops, money.TRANSFER_LOOPS_SQL)])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duckdb_connection(folder), sql)


def test_statements_add_up_in_time_order(spark):
    # Two transfers at one time go by id; the last one is to the sender itself, one has no time, one no amount.
    transfers = [(1, 2, 90, 10.125), (1, 2, 90, 0.5), (2, 1, 10, 3.0), (1, 3, None, 9.0), (1, 3, 100, None), (3, 3, 5, 4.0)]
    rows = money.client_statements(*graph(spark, transfers)).orderBy("client_id", "booked_at", "transaction_id").collect()
    assert [(r.client_id, r.transaction_id, r.change_cents, r.balance_cents) for r in rows] == [
        (1, 1002, 300, 300), (1, 1000, -1013, -713), (1, 1001, -50, -763),
        (2, 1002, -300, -300), (2, 1000, 1013, 713), (2, 1001, 50, 763), (3, 1005, 0, 0)]


def test_a_deposit_adds_to_the_balance(spark):
    nodes, edges = graph(spark, [(1, 2, 1, 2.0)])
    nodes = nodes.withColumn("labels", F.when(F.col("id") == 1000, F.array(F.lit("Transaction"), F.lit("Deposit"))).otherwise(F.col("labels")))
    twice = edges.unionByName(edges.withColumn("id", F.col("id") + 9000))
    assert {(r.client_id, r.balance_cents) for r in money.client_statements(nodes, twice).collect()} == {(1, 200), (2, 200)}
