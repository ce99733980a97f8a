"""Small reporting jobs: case-fold collisions, edge-list export, text sinks of the feed ranking."""

import os

import pytest

from linkrank.functions.text import casefold
from linkrank.plans import feed


def test_casefold_groups_full_folds(spark):
    # Made-up page names that differ only by letter case, one of them by a full fold (ß -> ss).
    names = ["Straße", "STRASSE", "strasse", "Other", "other", "Solo", "İx"]
    df = spark.createDataFrame([(n,) for n in names], "node_id string")
    folded = {r.node_id: r.f for r in df.select("node_id", casefold("node_id").alias("f")).collect()}
    assert folded["Straße"] == folded["STRASSE"] == "strasse"
    assert folded["Other"] == folded["other"]


def test_case_collisions_on_feed(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    nodes = [r.node_id for r in feed.build_anchor_graph(spark, tables).collect()]
    groups = {}
    for n in nodes:
        groups.setdefault(n.casefold(), []).append(n)
    want = {k: sorted(v, key=str.encode) for k, v in groups.items() if len(v) >= 2}
    got = {r.folded: list(r.names) for r in feed.link_target_case_collisions(spark, tables).collect()}
    assert got == want


def test_edge_list_export(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "export")
    edges = feed.export_edge_list(spark, tables, out)
    graph = {r.node_id: list(r.links) for r in feed.build_anchor_graph(spark, tables).collect()}
    assert sorted((r.src, r.dst) for r in edges.collect()) == sorted((u, v) for u, vs in graph.items() for v in vs)
    nodes = {r.node_id: r.out_degree for r in spark.read.parquet(os.path.join(out, "nodes")).collect()}
    assert nodes == {u: len(vs) for u, vs in graph.items()}


def test_rank_text_of_the_feed(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    ranks = {r.node_id: r.rank for r in feed.pagerank(spark, tables).collect()}
    lines = [r.value for r in feed.write_all_ranks_text(spark, tables, os.path.join(scratch, "all")).collect()]
    parsed = {line[1:].rsplit(",", 1)[0]: float(line.rsplit(",", 1)[1][:-1]) for line in lines}
    assert len(lines) == len(ranks) and parsed.keys() == ranks.keys()
    for v, x in ranks.items():
        assert parsed[v] == pytest.approx(x, rel=1e-9)
    top = feed.write_top_ranks_text(spark, tables, os.path.join(scratch, "top")).orderBy("pos").collect()
    best = sorted(ranks, key=lambda v: (round(ranks[v], 13), v.encode()), reverse=True)[:100]
    assert [r.value[1:].rsplit(",", 1)[0] for r in top] == best
    assert [r.pos for r in top] == list(range(1, len(best) + 1))
    parts = [p for p in os.listdir(os.path.join(scratch, "top", "TopKRanks")) if p.startswith("part-")]
    assert len(parts) == 1
