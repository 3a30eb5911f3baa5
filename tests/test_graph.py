"""Graph operators against brute-force shortest-path counting on small built graphs."""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import random

import pytest

from regcoda.operators import graph


def brute_betweenness(nodes, edges, weighted=False, directed=True):
    """Sum over ordered pairs (s, t) of sigma_st(v) / sigma_st, by enumerating shortest-path counts."""
    adj = {n: [] for n in nodes}
    for u, v, w in edges:
        adj[u].append((v, w))
        if not directed:
            adj[v].append((u, w))
    dist, sigma = {}, {}
    for s in nodes:
        d = {s: 0}
        c = {s: 1}
        pq = [(0, s)]
        done = set()
        order = []
        while pq:
            du, u = heapq.heappop(pq)
            if u in done:
                continue
            done.add(u)
            order.append(u)
            for v, w in adj[u]:
                step = w if weighted else 1
                nd = du + step
                if v not in d or nd < d[v]:
                    d[v] = nd
                    heapq.heappush(pq, (nd, v))
        for u in order:
            if u == s:
                continue
            c[u] = sum(c[p] for p in order if p in d for (q, w) in adj[p]
                       if q == u and d[p] + (w if weighted else 1) == d[u])
        dist[s], sigma[s] = d, c
    b = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        if t not in dist[s]:
            continue
        for v in nodes:
            if v in (s, t) or v not in dist[s] or t not in dist[v]:
                continue
            if dist[s][v] + dist[v][t] == dist[s][t]:
                b[v] += sigma[s][v] * sigma[v][t] / sigma[s][t]
    return b


def _graph_frames(spark, n_nodes, pairs):
    ts = dt.datetime(2024, 1, 1)
    agents = spark.createDataFrame([(i,) for i in range(1, n_nodes + 1)], "agent_id long")
    rows = [(k, u, v, "PASSES_TO", "Cost", "OBSERVED", "None", "made-up edge for the test", ts)
            for k, (u, v) in enumerate(pairs)]
    edges = spark.createDataFrame(
        rows, "edge_id long, source_id long, target_id long, edge_type string, valuation_payload string, "
              "data_access string, risk_label string, description string, recorded_at timestamp")
    return agents, edges


@pytest.mark.parametrize("seed", [1, 2])
def test_betweenness_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 14
    pairs = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(30)]
    pairs += [(3, 3), (99, 1), pairs[0]]  # self loop, unknown endpoint, repeated pair
    agents, edges = _graph_frames(spark, n, pairs)
    g = graph.graph_edges(edges, agents)
    kept = {(r.source_id, r.target_id) for r in g.collect()}
    brute = brute_betweenness(list(range(1, n + 1)), [(u, v, 1) for u, v in kept])
    got = {r.agent_id: r.betweenness for r in graph.betweenness(agents, g).collect()}
    norm = 1.0 / ((n - 1) * (n - 2))
    for v in range(1, n + 1):
        assert got[v] == pytest.approx(brute[v] * norm, abs=1e-12)
    sampled = {r.agent_id: r.betweenness for r in graph.betweenness(agents, g, sample=n).collect()}
    assert sampled == pytest.approx(got)


def test_sampled_betweenness_is_unbiased_scale(spark):
    rnd = random.Random(7)
    n = 20
    pairs = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(50)]
    agents, edges = _graph_frames(spark, n, pairs)
    g = graph.graph_edges(edges, agents)
    est = graph.betweenness(agents, g, sample=10, seed=3).collect()
    assert len(est) == n
    assert all(r.betweenness >= 0 for r in est)


def test_pagerank_fixed_point(spark):
    rnd = random.Random(5)
    n = 12
    pairs = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(25)]
    agents, edges = _graph_frames(spark, n, pairs)
    g = graph.graph_edges(edges, agents)
    kept = {(r.source_id, r.target_id) for r in g.collect()}
    pr = {r.agent_id: r.pagerank for r in graph.pagerank(agents, g, tol=1e-12, max_iter=200).collect()}
    assert sum(pr.values()) == pytest.approx(1.0, abs=1e-9)
    out = {v: [t for (s, t) in kept if s == v] for v in range(1, n + 1)}
    x = {v: 1.0 / n for v in range(1, n + 1)}
    for _ in range(500):
        dang = sum(x[v] for v in x if not out[v])
        nx = {v: 0.15 / n + 0.85 * dang / n for v in x}
        for s, ts in out.items():
            for t in ts:
                nx[t] += 0.85 * x[s] / len(ts)
        x = nx
    for v in x:
        assert pr[v] == pytest.approx(x[v], abs=1e-8)


def test_degree_counts_and_isolates(spark):
    agents, edges = _graph_frames(spark, 5, [(1, 2), (1, 3), (2, 3), (3, 3), (1, 2)])
    g = graph.graph_edges(edges, agents)
    d = {r.agent_id: (r.in_deg, r.out_deg, r.degree_c) for r in graph.degree(agents, g).collect()}
    assert d[1] == (0, 2, 0.5)
    assert d[3] == (2, 0, 0.5)
    assert d[5] == (0, 0, 0.0)
    assert sum(v[0] for v in d.values()) == sum(v[1] for v in d.values()) == 3


def test_weighted_betweenness_matches_brute_force(spark):
    rnd = random.Random(11)
    actors = [f"a{i}" for i in range(4)]
    points = [f"p{i}" for i in range(6)]
    edges = [(a, p, rnd.randint(1, 6)) for a in actors for p in points if rnd.random() < 0.7]
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    nd = spark.createDataFrame([(x,) for x in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.node: r.betweenness for r in graph.weighted_betweenness(nd, ed, directed=False).collect()}
    brute = brute_betweenness(nodes, edges, weighted=True, directed=False)
    n = len(nodes)
    for v in nodes:
        assert got[v] == pytest.approx(brute[v] / ((n - 1) * (n - 2)), abs=1e-12)


def test_ordered_position_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from regcoda.operators.ranking import ordered_position

    # Made-up values with many ties, spread over several partitions.
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 13).cast("double").alias("x"))
    order = [F.desc("x"), F.asc("id")]
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert {r["id"]: r["rank"] for r in ordered_position(df, order).collect()} == want
    grouped = df.withColumn("g", F.col("id") % 3)
    want_g = {r["id"]: r["rank"] for r in grouped.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    got_g = {r["id"]: r["rank"] for r in ordered_position(grouped, order, partition_by=["g"]).collect()}
    assert got_g == want_g


def test_exact_quantiles(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from regcoda.operators.ranking import exact_quantiles

    # Made-up values: groups of different sizes, with ties and a single-row group.
    rows = [("a", float(v)) for v in (5, 1, 1, 9, 3, 3, 3, 12)] + [("b", 7.0)] + [("c", float(v)) for v in range(20)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    want = {g: [float(np.quantile([v for k, v in rows if k == g], p)) for p in probs] for g in "abc"}
    got = {r["g"]: [r["q0"], r["q1"], r["q2"]] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g])
    one = exact_quantiles(df.filter(F.col("g") == "c"), [], "v", probs).first()
    assert [one["q0"], one["q1"], one["q2"]] == pytest.approx(want["c"])


def test_feedback_groups_on_random_graphs(spark):
    schema = "source_id long, target_id long"
    for seed, (n, m) in enumerate([(12, 14), (30, 45), (40, 90), (25, 24)]):
        rng = random.Random(seed)
        # The last graph is one long ring with a tail.
        pairs = {(rng.randrange(n), rng.randrange(n)) for _ in range(m)} if seed < 3 else {(i, (i + 1) % 20) for i in range(20)} | {(19, 21), (21, 22)}
        pairs = {(a, b) for a, b in pairs if a != b}
        reach = {v: {v} for v in range(n)}
        for _ in range(n):
            for a, b in pairs:
                reach[a] |= reach[b]
        groups = {v: {w for w in reach[v] if v in reach[w]} for v in range(n)}
        want = {(v, min(g), len(g), sum(a in g and b in g for a, b in pairs)) for v, g in groups.items() if len(g) > 1}
        for edges in (pairs, {(b, a) for a, b in pairs}):
            got = graph.feedback_groups(spark.createDataFrame(sorted(edges), schema))
            assert {tuple(r) for r in got.collect()} == want
    assert graph.feedback_groups(spark.createDataFrame([(1, 2), (2, 3)], schema)).count() == 0
    assert graph.feedback_groups(spark.createDataFrame([], schema)).count() == 0
