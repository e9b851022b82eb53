"""Graph jobs on hand-built graphs and against brute-force calculations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from riverbed.operators import communities, graph, learn, patterns, rings
from riverbed.operators.components import connected_components
from riverbed.plans import graph_jobs
from riverbed.sources.tables import SCHEMAS
from tests.oracle import rows_of_spark

NODE = SCHEMAS["graph_nodes"]
EDGE = SCHEMAS["graph_edges"]


def _nodes(spark, rows):
    return spark.createDataFrame([(i, labels, None, amount, None) for i, labels, amount in rows], NODE)


def _edges(spark, rows):
    return spark.createDataFrame([(i, s, d, t, None) for i, s, d, t in rows], EDGE)


def _union_find(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_paths_are_counted_per_transaction_label(spark):
    fraud = ["Client", "FirstPartyFraudster"]
    nodes = _nodes(spark, [(1, fraud, None), (2, fraud, None), (3, ["Client"], None), (4, ["Client"], None),
                           (5, ["Client"], None), (10, ["Transaction", "Payment"], 5.0),
                           (11, ["Transaction", "Debit"], 1.0), (6, fraud, None)])
    edges = _edges(spark, [(100, 1, 10, "PERFORMED"), (101, 10, 2, "TO"), (102, 3, 10, "X"),
                           (103, 10, 4, "TO"), (104, 5, 10, "Y"),
                           (105, 6, 11, "PERFORMED"), (106, 11, 1, "TO")])
    got = dict(patterns.fraud_transaction_types(nodes, edges).collect())
    assert got == {"Transaction": 6, "Payment": 6}
    contacts = {r.client_id: (r.n_fraudsters, r.n_transactions)
                for r in patterns.second_degree_fraud_contacts(nodes, edges).collect()}
    assert contacts == {3: (2, 1), 4: (2, 1), 5: (2, 1)}


def test_label_sets_are_sets(spark):
    nodes = graph.clean_nodes(_nodes(spark, [(1, ["A", "B"], None), (2, ["B", "A", "A"], None), (3, [], None),
                                             (3, [], None)]))
    got = {tuple(r.Label): r.Count for r in graph.label_set_counts(nodes).collect()}
    assert got == {("A", "B"): 2, (): 1}
    assert graph.count_nodes(nodes).first().TotalNodes == 3


def test_empty_graph(spark):
    nodes = _nodes(spark, [])
    edges = _edges(spark, [])
    assert graph.count_nodes(nodes).first().TotalNodes == 0
    assert graph.count_edges(edges).first().TotalRelationships == 0
    assert connected_components(nodes, edges).count() == 0


def test_ring_pairs_directions_loops_and_parallels(spark):
    clients = _nodes(spark, [(i, ["Client"], None) for i in range(1, 6)])
    links = _edges(spark, [(1, 1, 2, "SHARED_IDENTIFIERS"), (2, 3, 4, "SHARED_IDENTIFIERS"),
                           (3, 4, 3, "SHARED_IDENTIFIERS"), (4, 5, 5, "SHARED_IDENTIFIERS")])
    comps = connected_components(clients, links)
    assert {r.nodeId: r.componentId for r in comps.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    pairs = Counter(tuple(r) for r in rings.ring_pairs(comps, links.select("id", "src", "dst"), 0).collect())
    assert pairs == Counter({(1, 2): 1, (2, 1): 1, (3, 4): 2, (4, 3): 2, (5, 5): 1})
    counts = {r.threshold: r.n_clusters for r in rings.fraud_ring_counts(comps, [0, 1, 2]).collect()}
    assert counts == {0: 3, 1: 2, 2: 0}


def test_long_alternating_chain_is_one_component(spark):
    n = 1000
    clients = _nodes(spark, [(i, ["Client"], None) for i in range(n)])
    links = _edges(spark, [(i, i, i + 1, "L") if i % 2 else (i, i + 1, i, "L") for i in range(n - 1)])
    comps = connected_components(clients, links)
    assert comps.select("componentId").distinct().collect()[0].componentId == 0
    assert comps.count() == n


def test_components_match_union_find_on_random_graphs(spark):
    rnd = random.Random(7)
    ids = list(range(1, 400))
    pairs = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(300)]
    clients = _nodes(spark, [(i, ["Client"], None) for i in ids])
    links = _edges(spark, [(k, a, b, "L") for k, (a, b) in enumerate(pairs)])
    got = {r.nodeId: r.componentId for r in connected_components(clients, links).collect()}
    assert got == _union_find(ids, pairs)


def test_triangles_and_hops_match_brute_force(spark):
    rnd = random.Random(3)
    ids = list(range(1, 60))
    pairs = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(200)]
    fraud = {5, 17}
    clients = _nodes(spark, [(i, ["Client", "FirstPartyFraudster"] if i in fraud else ["Client"], None)
                             for i in ids])
    links = _edges(spark, [(k, a, b, "SHARED_IDENTIFIERS") for k, (a, b) in enumerate(pairs)])
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {i: sum(1 for x, y in combinations(sorted(adj[i]), 2) if y in adj[x]) for i in ids}
    got = {r.client_id: r.triangles for r in rings.ring_triangles(clients, links).collect()}
    assert got == want
    dist = {f: 0 for f in fraud}
    frontier = list(fraud)
    while frontier:
        nxt = []
        for v in frontier:
            for u in adj[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    hops = {r.client_id: r.hops for r in rings.shortest_hops_to_fraud(clients, links).collect()}
    assert hops == {i: dist.get(i) for i in ids}


def test_two_hop_counts_follow_the_degree_law(spark):
    edges = _edges(spark, [(1, 1, 2, "A"), (2, 2, 3, "A"), (3, 2, 2, "B"), (4, 1, 2, "B")])
    got = {(r.type_1, r.type_2): r.n_paths for r in graph.two_hop_path_counts(edges).collect()}
    # node 1: A1 B1 -> AB 1, BA 1; node 2: A2 B2 -> AA 2, AB 4, BA 4, BB 2; node 3: A1
    assert got == {("A", "B"): 5, ("B", "A"): 5, ("A", "A"): 2, ("B", "B"): 2}


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(11)
    n = 40
    ids = list(range(n))
    arcs = Counter((rnd.randrange(n), rnd.randrange(n)) for _ in range(90))
    vertices = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    arc_df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in arcs.items()], "a BIGINT, b BIGINT, w DOUBLE")
    got = {r.id: r.rank for r in communities.pagerank(vertices, arc_df).collect()}
    W = np.zeros((n, n))
    for (a, b), w in arcs.items():
        W[a, b] += w
    out = W.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        s = r[out == 0].sum()
        r = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ W[out > 0] + s / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[i] - r[i]) / r[i] for i in ids) < 1e-4


def test_label_propagation_matches_python(spark):
    rnd = random.Random(5)
    ids = list(range(1, 80))
    pairs = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(150)]
    nodes = _nodes(spark, [(i, ["N"], None) for i in ids])
    edges = _edges(spark, [(k, a, b, "E") for k, (a, b) in enumerate(pairs)])
    nbrs = defaultdict(list)
    for a, b in pairs:
        nbrs[a].append(b)
        if a != b:
            nbrs[b].append(a)
    lab = {i: i for i in ids}
    for _ in range(5):
        new = {}
        for v in ids:
            if not nbrs[v]:
                new[v] = lab[v]
                continue
            c = Counter(lab[u] for u in nbrs[v])
            best = max(c.values())
            new[v] = min(k for k, x in c.items() if x == best)
        lab = new
    got = {r.id: r.community for r in communities.label_propagation(nodes, edges, 5).collect()}
    assert got == lab


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_classifier_generalises_to_held_out_clients(spark, data_dir, scale):
    scores = graph_jobs.fraudster_classifier(spark, f"{data_dir}/{scale}").collect()
    nodes, _ = graph_jobs.load_graph(spark, f"{data_dir}/{scale}")
    fraud = {r.id for r in nodes.where("array_contains(labels, 'FirstPartyFraudster')").select("id").collect()}
    test = [(r.score, r.client_id in fraud) for r in scores if r.split == "test"]
    assert all(r.split == ("test" if r.client_id % 5 == 0 else "train") for r in scores)
    pos = [s for s, y in test if y]
    neg = [s for s, y in test if not y]
    assert len(pos) >= 20 and len(neg) >= 20
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.70


def test_classifier_features_never_read_test_labels(spark, data_dir):
    nodes, edges = graph_jobs.load_graph(spark, f"{data_dir}/sf0.01")
    clients, links = rings.project_clients(nodes, edges)
    comps = connected_components(clients, links)
    def rounded(rows):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    base = rounded(learn.client_features(nodes, edges, comps).drop("y").orderBy("client_id").collect())
    flipped = nodes.selectExpr(
        "id", "CASE WHEN id % 5 = 0 AND array_contains(labels, 'Client') THEN "
        "filter(labels, x -> x <> 'FirstPartyFraudster') ELSE labels END AS labels", "name", "amount", "created_at")
    again = rounded(learn.client_features(flipped, edges, comps).drop("y").orderBy("client_id").collect())
    assert base == again


def test_pagerank_with_co_partitioned_transitions(spark):
    rnd = random.Random(12)
    n = 30
    arcs = Counter((rnd.randrange(n), rnd.randrange(n)) for _ in range(70))
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id BIGINT")
    arc_df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in arcs.items()], "a BIGINT, b BIGINT, w DOUBLE")
    small = {r.id: r.rank for r in communities.pagerank(vertices, arc_df).collect()}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = {r.id: r.rank for r in communities.pagerank(vertices, arc_df).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert max(abs(small[i] - large[i]) / small[i] for i in range(n)) < 1e-9


def test_ranks_and_communities_are_never_broadcast(spark):
    vertices = spark.createDataFrame([(i,) for i in range(6)], "id BIGINT")
    arcs = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 2.0), (4, 5, 1.0)], "a BIGINT, b BIGINT, w DOUBLE")
    edges = arcs.selectExpr("a AS src", "b AS dst")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert communities.pagerank(vertices, arcs).count() == 6
        assert communities.label_propagation(vertices, edges).count() == 6
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_ring_jobs_reuse_a_stored_ring_table(spark, data_dir, scratch):
    from tests.oracle import rows_of_spark
    base = f"{data_dir}/sf0.01"
    stored = graph_jobs.weakly_connected_components(spark, base, out_dir=f"{scratch}/rings")
    assert rows_of_spark(stored) == rows_of_spark(graph_jobs.weakly_connected_components(spark, base))
    for job in (graph_jobs.component_sizes, graph_jobs.fraud_rings_gt9, graph_jobs.ring_summary):
        again = job(spark, base, components_path=f"{scratch}/rings")
        assert rows_of_spark(again) == rows_of_spark(job(spark, base)), job.__name__


def test_parallel_payment_edges_weigh_once(spark):
    nodes = spark.createDataFrame([(1, ["Client"]), (2, ["Client"]), (3, ["Transaction", "Transfer"])], "id BIGINT, labels ARRAY<STRING>")
    edges = spark.createDataFrame([(1, 1, 3, "PERFORMED"), (2, 1, 3, "PERFORMED"), (3, 3, 2, "TO"), (4, 3, 2, "TO")],
                                  "id BIGINT, src BIGINT, dst BIGINT, type STRING")
    assert [tuple(r) for r in patterns.client_transfer_arcs(nodes, edges).collect()] == [(1, 2, 1.0)]


def test_distinct_payers_are_estimated_within_five_percent(spark):
    payers = {1: 3, 2: 4000}
    paid = [(10_000 * m + i, m, 100 + i) for m, n in payers.items() for i in range(n)]
    nodes = _nodes(spark, [(100 + i, ["Client"], None) for i in range(4000)] + [(m, ["Merchant"], None) for m in payers]
                   + [(t, ["Transaction", "Payment"], 1.0) for t, _, _ in paid])
    edges = _edges(spark, [(2 * t, client, t, "PERFORMED") for t, _, client in paid]
                   + [(2 * t + 1, t, merchant, "TO") for t, merchant, _ in paid])
    got = {r.merchant_id: r.n_payers_est for r in patterns.distinct_payers_approx(nodes, edges).collect()}
    assert got.keys() == payers.keys()
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in payers.items())


def test_jobs_read_a_stored_clean_graph(spark, data_dir, scratch):
    stored = graph_jobs.store_graph(spark, f"{data_dir}/sf0.01", f"{scratch}/clean")
    for job in (graph_jobs.node_count, graph_jobs.edge_count, graph_jobs.label_set_counts, graph_jobs.node_degrees, graph_jobs.fraud_transaction_types):
        found = job(spark, stored)
        assert rows_of_spark(found) == rows_of_spark(job(spark, f"{data_dir}/sf0.01"))
    nodes, edges = graph_jobs.load_graph(spark, stored)
    assert all(stored in file for table in (nodes, edges) for file in table.inputFiles())
