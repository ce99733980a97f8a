"""Graph jobs checked against brute-force computations on the smallest tables."""

import collections
import math
import os

import numpy as np
import pytest

from linkrank.operators.approx import heavy_hitters
from linkrank.operators.components import hops_from, star_forest, strongly_connected_components, weakly_connected_components
from linkrank.operators.graph import graph_from_adjacency
from linkrank.plans import feed


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def adjacency(spark, small):
    return {r.node_id: list(r.links) for r in feed.build_anchor_graph(spark, small).collect()}


def _matrix_ranks(adjacency, alpha, iterations=None, tol=None, seed=None):
    nodes = sorted(adjacency)
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    r = np.zeros(n)
    if seed is None:
        r[:] = 1.0 / n
    else:
        r[index[seed]] = 1.0
    steps = 0
    while True:
        d = sum(r[index[u]] for u in nodes if not adjacency[u])
        m = np.zeros(n)
        for u, ts in adjacency.items():
            for t in ts:
                m[index[t]] += r[index[u]] / len(ts)
        if seed is None:
            new = alpha / n + (1 - alpha) * (d / n + m)
        else:
            new = (1 - alpha) * m
            new[index[seed]] += alpha + (1 - alpha) * d
        steps += 1
        change = np.abs(new - r).sum()
        r = new
        if iterations is not None and steps == iterations:
            break
        if tol is not None and (change < tol or steps == 200):
            break
    return {v: r[index[v]] for v in nodes}, steps


def test_weak_components(spark, adjacency):
    parent = {v: v for v in adjacency}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for u, ts in adjacency.items():
        for t in ts:
            a, b = find(u), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in adjacency:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    g = graph_from_adjacency(spark.createDataFrame(list(adjacency.items()), "node_id string, links array<string>"))
    got = {r.node_id: (r.component, r.component_size) for r in weakly_connected_components(g).collect()}
    assert got == want


def _reach(adjacency, start):
    seen, todo = {start}, [start]
    while todo:
        for t in adjacency[todo.pop()]:
            if t not in seen:
                seen.add(t)
                todo.append(t)
    return seen


def test_strong_components(spark, adjacency):
    reach = {v: _reach(adjacency, v) for v in adjacency}
    want = {}
    for v in adjacency:
        scc = [u for u in reach[v] if v in reach[u]]
        want[v] = (min(scc), len(scc))
    g = graph_from_adjacency(spark.createDataFrame(list(adjacency.items()), "node_id string, links array<string>"))
    got = {r.node_id: (r.component, r.component_size) for r in strongly_connected_components(g).collect()}
    assert got == want


def test_strong_components_of_a_made_up_graph(spark):
    rows = [("a", ["b"]), ("b", ["c"]), ("c", ["a", "d"]), ("d", ["e"]), ("e", ["d"]), ("f", []), ("g", ["a"])]
    g = graph_from_adjacency(spark.createDataFrame(rows, "node_id string, links array<string>"))
    got = {r.node_id: (r.component, r.component_size) for r in strongly_connected_components(g).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1), "g": ("g", 1)}


def test_hops(spark, adjacency):
    hub = "Main_Portal_5e0b"
    want, frontier, hops = {hub: 0}, [hub], 0
    while frontier:
        hops += 1
        nxt = []
        for u in frontier:
            for t in adjacency[u]:
                if t not in want:
                    want[t] = hops
                    nxt.append(t)
        frontier = nxt
    g = graph_from_adjacency(spark.createDataFrame(list(adjacency.items()), "node_id string, links array<string>"))
    assert {r.node_id: r.hops for r in hops_from(g, hub).collect()} == want
    assert hops_from(g, "no such page").count() == 0


def test_until_converged(spark, small, adjacency):
    want, steps = _matrix_ranks(adjacency, 0.15, tol=1e-10)
    rows = feed.pagerank_until_converged(spark, small).collect()
    assert abs(rows[0].iterations - steps) <= 1
    for r in rows:
        assert r.rank == pytest.approx(want[r.node_id], abs=1e-12)


def test_personalized(spark, small, adjacency):
    want, _ = _matrix_ranks(adjacency, 0.15, iterations=20, seed="Main_Portal_5e0b")
    got = {r.node_id: r.rank for r in feed.personalized_pagerank_hub(spark, small).collect()}
    assert set(got) == {v for v, x in want.items() if x > 0}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, x in got.items():
        assert x == pytest.approx(want[v], abs=1e-12)


def test_monte_carlo_accuracy(spark, small, adjacency):
    exact, _ = _matrix_ranks(adjacency, 0.15, tol=1e-10)
    got = {r.node_id: r.rank for r in feed.pagerank_monte_carlo(spark, small, seed=7).collect()}
    n = len(exact)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    big = [v for v, x in exact.items() if x >= 10 / n]
    close = [v for v in big if abs(got[v] - exact[v]) <= 0.1 * exact[v]]
    assert len(close) >= 0.95 * len(big)
    top_exact = set(sorted(exact, key=exact.get, reverse=True)[:20])
    top_est = set(sorted(got, key=got.get, reverse=True)[:20])
    assert len(top_exact & top_est) >= 16


def test_edge_sample_preview(spark, small, adjacency):
    exact, _ = _matrix_ranks(adjacency, 0.15, iterations=10)
    top_exact = set(sorted(exact, key=lambda v: (exact[v], v), reverse=True)[:20])
    preview = {r.node_id for r in feed.pagerank_on_edge_sample(spark, small, seed=3).collect()}
    assert len(top_exact & preview) >= 10


def test_heavy_hitters_bounds(spark):
    # Made-up keys: one hot key with a third of all rows, a few warm ones, a long tail.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(150)] + [f"tail{i}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "target string").repartition(7)
    got = {r.target: r.est_count for r in heavy_hitters(df, "target").collect()}
    counts = collections.Counter(keys)
    total = len(keys)
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got
        if k in got:
            assert c >= 0.005 * total
            assert abs(got[k] - c) <= 0.001 * total


def test_sketch_estimates(spark, small):
    row = feed.approx_distinct_targets(spark, small).first()
    links = feed.drop_self_links(spark, small)
    exact_targets = links.select("target").distinct().count()
    exact_pages = links.select("page").distinct().count()
    assert abs(row.n_targets - exact_targets) <= 0.02 * exact_targets
    assert abs(row.n_pages - exact_pages) <= 0.02 * exact_pages
    daily = {r.day: r.n_pages for r in feed.approx_daily_distinct_pages(spark, small).collect()}
    anchors = spark.read.parquet(os.path.join(small, "anchors.parquet"))
    from pyspark.sql import functions as F

    exact = {r.day: r.n for r in anchors.groupBy(F.to_date("seen_at").alias("day")).agg(F.countDistinct("page").alias("n")).collect()}
    assert set(daily) == set(exact)
    for day, n in exact.items():
        assert daily[day] == n if n < 100 else abs(daily[day] - n) <= 0.03 * n


def test_in_degree_quantiles(spark, small):
    values = sorted(r.in_degree for r in feed.in_degrees(spark, small).collect())
    n = len(values)
    for r in feed.approx_in_degree_quantiles(spark, small).collect():
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.in_degree]
        assert positions and min(abs(p - target) for p in positions) <= 0.005 * n + 1


def test_rank_reports(spark, small, adjacency):
    ranks9, _ = _matrix_ranks(adjacency, 0.15, iterations=9)
    ranks10, _ = _matrix_ranks(adjacency, 0.15, iterations=10)
    top10 = sorted(ranks10, key=lambda v: (round(ranks10[v], 13), v.encode()), reverse=True)[:10]
    want = set()
    for t in top10:
        sources = [(ranks9[u] / len(ts), u) for u, ts in adjacency.items() if t in ts]
        for pos, (c, u) in enumerate(sorted(sources, key=lambda x: (round(x[0], 18), x[1].encode()), reverse=True)[:5], 1):
            want.add((t, u, pos))
    got = {(r.target, r.source, r.source_pos) for r in feed.incoming_rank_sources(spark, small).collect()}
    assert got == want
    bands = collections.Counter(math.floor(math.log10(x)) for x in ranks10.values())
    got = {r.band: r.n_nodes for r in feed.rank_histogram(spark, small).collect()}
    assert got == dict(bands)
    sweep = feed.pagerank_alpha_sweep(spark, small).collect()
    for alpha in (0.05, 0.15, 0.3, 0.5):
        r, _ = _matrix_ranks(adjacency, alpha, iterations=10)
        want_top = sorted(r, key=lambda v: (round(r[v], 13), v.encode()), reverse=True)[:10]
        got_top = [x.node_id for x in sorted((x for x in sweep if x.alpha == alpha), key=lambda x: x.pos)]
        assert got_top == want_top


def test_link_numbering_is_a_permutation_per_page(spark):
    from linkrank.operators.approx import number_links

    # Made-up graph: one page with far more links than the bucket count, and small ones.
    rows = [("hub", f"t{i}") for i in range(500)] + [("a", "b"), ("a", "c"), ("b", "a")]
    numbered = number_links(spark.createDataFrame(rows, "src string, dst string"), buckets=8).collect()
    by_src = collections.defaultdict(list)
    for r in numbered:
        by_src[r.src].append(r.idx)
    assert sorted(by_src["hub"]) == list(range(500))
    assert sorted(by_src["a"]) == [0, 1] and by_src["b"] == [0]


def test_two_pages_linking_to_a_third_are_one_component(spark):
    pairs = spark.createDataFrame([("a", "c"), ("b", "c"), ("x", "y")], "u string, v string")
    assert sorted(map(tuple, star_forest(pairs).collect())) == [("a", "b"), ("a", "c"), ("x", "y")]
