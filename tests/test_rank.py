"""Ranking: golden values, edge cases, laws on random graphs, and plan shape."""

from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.graph import graph_from_adjacency, merge_duplicate_pages
from linkrank.operators.rank import (
    PowerIteration,
    _static_plan,
    check_parameters,
    loop_partitions,
    pagerank,
    ranks_of,
    significant_change,
    top_k_ranks,
)

GRAPH = [("A", ["B", "C"]), ("B", ["C", "E"]), ("C", ["A"]), ("D", []), ("E", []), ("F", ["C"])]
TEN_STEPS = {
    "A": 0.301103736617470,
    "B": 0.178135940488093,
    "C": 0.295814635219245,
    "D": 0.049862794249502,
    "E": 0.125220099176188,
    "F": 0.049862794249502,
}
TRACE = [0.333333333333, 0.215277777778, 0.171793981481, 0.160895158179, 0.181168549061,
         0.171791546358, 0.176551453046, 0.175174565046, 0.174987320175, 0.175502077055]


def exact_ranks(adjacency: dict[str, list[str]], alpha, iterations):
    """The rank recurrence in exact fractions, for comparison."""
    nodes = sorted(set(adjacency) | {t for ts in adjacency.values() for t in ts})
    n = len(nodes)
    a = Fraction(alpha)
    r = {v: Fraction(1, n) for v in nodes}
    trace = []
    for _ in range(iterations):
        d = sum(r[u] for u in nodes if not adjacency.get(u))
        trace.append(d)
        m = {v: Fraction(0) for v in nodes}
        for u, ts in adjacency.items():
            for t in ts:
                m[t] += r[u] / len(ts)
        r = {v: a / n + (1 - a) * (d / n + m[v]) for v in nodes}
    return r, trace


def _adjacency(spark, rows):
    return spark.createDataFrame(rows, "node_id string, links array<string>")


def test_golden_ten_steps(spark):
    state = pagerank(graph_from_adjacency(_adjacency(spark, GRAPH)), 0.15, 10)
    got = {r.node_id: r.rank for r in ranks_of(state).collect()}
    for node, value in TEN_STEPS.items():
        assert got[node] == pytest.approx(value, abs=1e-12)
    assert [round(d, 12) for d in state.trace] == TRACE


def test_golden_top_five_tie_to_greater_name(spark):
    state = pagerank(graph_from_adjacency(_adjacency(spark, GRAPH)), 0.15, 10)
    top = top_k_ranks(ranks_of(state), 5).orderBy("pos").collect()
    assert [r.node_id for r in top] == ["A", "C", "B", "E", "F"]
    assert [r.pos for r in top] == [1, 2, 3, 4, 5]


def test_one_and_two_steps_match_exact_arithmetic(spark):
    adjacency = dict(GRAPH)
    g = graph_from_adjacency(_adjacency(spark, GRAPH))
    for steps in (1, 2):
        exact, _ = exact_ranks(adjacency, Fraction(15, 100), steps)
        got = {r.node_id: r.rank for r in ranks_of(pagerank(g, 0.15, steps)).collect()}
        for v, value in exact.items():
            assert got[v] == pytest.approx(float(value), abs=1e-14)


def test_edge_cases(spark):
    empty = graph_from_adjacency(_adjacency(spark, []))
    assert ranks_of(pagerank(empty)).count() == 0
    pair = {r.node_id: r.rank for r in ranks_of(pagerank(graph_from_adjacency(_adjacency(spark, [("A", ["B"]), ("B", ["A"])])))).collect()}
    assert pair == {"A": pytest.approx(0.5), "B": pytest.approx(0.5)}
    lone = pagerank(graph_from_adjacency(_adjacency(spark, [("A", [])])))
    assert ranks_of(lone).first().rank == pytest.approx(1.0) and lone.trace[0] == 1.0
    g = graph_from_adjacency(_adjacency(spark, GRAPH))
    zero = pagerank(g, 0.15, 0)
    assert {round(r.rank, 12) for r in ranks_of(zero).collect()} == {round(1 / 6, 12)} and zero.trace == []
    teleport_only = ranks_of(pagerank(g, 1.0, 10)).collect()
    assert {round(r.rank, 12) for r in teleport_only} == {round(1 / 6, 12)}
    ranks = ranks_of(pagerank(g, 0.15, 10))
    assert top_k_ranks(ranks, 0).count() == 0 and top_k_ranks(ranks, 100).count() == 6


@pytest.mark.parametrize("alpha,iterations,k", [(1.5, 10, 100), (-0.1, 10, 100), (0.15, -1, 100), (0.15, 10, -1)])
def test_parameters_are_checked(alpha, iterations, k):
    with pytest.raises(ValueError):
        check_parameters(alpha, iterations, k)


def test_duplicate_pages_keep_one_list_and_all_targets(spark):
    records = spark.createDataFrame(
        [("A", ["C"]), ("A", ["B", "D"]), ("A", []), ("B", [])], "node_id string, links array<string>"
    )
    merged = {r.node_id: r.links for r in merge_duplicate_pages(records).collect()}
    assert merged == {"A": ["B", "D"], "B": [], "C": [], "D": []}


names = st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "Z", "é", "a~"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(names, st.sets(names, max_size=4), min_size=1, max_size=7), st.sampled_from([0.15, 0.5]))
def test_laws_on_random_graphs(spark, raw, alpha):
    adjacency = {u: sorted(t for t in ts if t != u) for u, ts in raw.items()}
    rows = [(u, ts) for u, ts in adjacency.items()]
    targets = {t for ts in adjacency.values() for t in ts} - set(adjacency)
    rows += [(t, []) for t in targets]
    g = graph_from_adjacency(spark.createDataFrame(rows, "node_id string, links array<string>").repartition(3))
    got = {r.node_id: r.rank for r in ranks_of(pagerank(g, alpha, 4)).collect()}
    exact, _ = exact_ranks(adjacency, Fraction(alpha).limit_denominator(100), 4)
    n = len(exact)
    assert set(got) == set(exact)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for v, value in exact.items():
        assert got[v] >= alpha / n - 1e-15
        assert got[v] == pytest.approx(float(value), abs=1e-12)


def _exchanges_outside_cache(plan: str) -> int:
    """Shuffles of a physical plan, not counting those that built a cached table."""
    count, cache_depth = 0, None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_depth is not None and depth > cache_depth:
            continue
        cache_depth = depth if "InMemoryRelation" in line else None
        count += "Exchange hashpartitioning" in line
    return count


def test_step_plan_has_at_most_one_shuffle_and_no_python(spark):
    g = graph_from_adjacency(_adjacency(spark, GRAPH))
    it = PowerIteration(g)
    state = it.step(it.initial())
    with _static_plan(spark, it.partitions):
        plan = it.update(state)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # One shuffle (the inbound sums) at most; none when the loop fits one partition.
    assert _exchanges_outside_cache(plan) <= 1
    # The plan of a late step is no bigger than that of an early one: lineage is cut each step.
    later = it.run(5, state)
    plan5 = it.update(later)._jdf.queryExecution().optimizedPlan().toString()
    plan1 = it.update(state)._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan5.splitlines()) == len(plan1.splitlines())


def test_hashed_and_name_keys_agree(spark):
    g = graph_from_adjacency(_adjacency(spark, GRAPH))
    hashed = PowerIteration(g)
    assert hashed.hashed_keys
    by_hash = {r.node_id: r.rank for r in ranks_of(hashed.run(10)).collect()}
    named = PowerIteration(g, name_keys=True)
    assert not named.hashed_keys
    by_name = {r.node_id: r.rank for r in ranks_of(named.run(10)).collect()}
    assert by_hash.keys() == by_name.keys()
    for v in by_hash:
        assert by_hash[v] == pytest.approx(by_name[v], abs=1e-15)
    into = spark.createDataFrame([("C",), ("E",)], "node_id string")
    sent = {(r.src, r.dst): r.mass for r in hashed.contributions_to(hashed.initial().ranks, into).collect()}
    assert sent == pytest.approx({("A", "C"): 1 / 12, ("B", "C"): 1 / 12, ("F", "C"): 1 / 6, ("B", "E"): 1 / 12})


def test_wide_loop_plan_has_exactly_one_shuffle(spark, monkeypatch):
    import linkrank.operators.rank as rank

    monkeypatch.setattr(rank, "EDGES_PER_PARTITION", 1)
    g = graph_from_adjacency(_adjacency(spark, GRAPH))
    it = PowerIteration(g)
    assert it.partitions > 1
    state = it.step(it.initial())
    with _static_plan(spark, it.partitions):
        plan = it.update(state)._jdf.queryExecution().executedPlan().toString()
    assert _exchanges_outside_cache(plan) == 1
    got = {r.node_id: r.rank for r in ranks_of(it.run(10, state)).collect()}
    for node, value in TEN_STEPS.items():
        assert got[node] == pytest.approx(value, abs=1e-12)


def test_tiny_ranks_keep_their_order(spark):
    ranks = spark.createDataFrame([("a", 3.1e-14), ("b", 3.4e-14), ("c", 2.0e-14), ("d", 3.1e-14 * (1 + 1e-15))], "node_id string, rank double")
    assert [r.node_id for r in top_k_ranks(ranks, 3).collect()] == ["b", "d", "a"]


def test_small_ranks_and_changes_keep_their_order(spark):
    ranks = [("a", 3.4e-14), ("b", 3.1e-14), ("c", 2.0e-14), ("d", 2.0e-14 * (1 + 1e-15))]
    df = spark.createDataFrame(ranks, "node_id string, rank double")
    assert [r.node_id for r in top_k_ranks(df, 4).collect()] == ["a", "b", "d", "c"]
    changes = spark.createDataFrame(
        [("a", 1e-14, 3e-14), ("b", 1e-14, 2e-14), ("c", 0.0, 0.0), ("d", 0.5, 0.5 + 1e-16), ("e", 0.5, 0.25)],
        "node_id string, before double, after double",
    ).withColumn("size", significant_change("before", "after"))
    sizes = {r.node_id: r["size"] for r in changes.collect()}
    assert sizes == {"a": 2e-14, "b": 1e-14, "c": 0.0, "d": 0.0, "e": 0.25}


def test_loop_width_grows_with_the_graph(spark):
    cores = spark.sparkContext.defaultParallelism
    assert loop_partitions(spark, 0) == max(2, cores)
    assert loop_partitions(spark, 5_000_000_000) == 5000
