"""Hubs, distances, link history and the crawl schedule against plain Python."""

import collections
import datetime
import math
import os
import random

import pytest
from test_dump_rules import record

from linkrank.operators import measures
from linkrank.operators.measures import hubs_and_authorities, pairs_within_clicks
from linkrank.session import kept_table
from linkrank.plans import dump, feed, versions


def frames(spark, graph):
    nodes = spark.createDataFrame([(v,) for v in graph], "node_id string")
    return nodes, spark.createDataFrame([(u, v) for u in graph for v in graph[u]], "src string, dst string")


def test_hubs_and_authorities(spark):
    graph = {"a": ["b", "c"], "b": ["c"], "c": [], "d": ["c", "b"], "e": []}
    hub = dict.fromkeys(graph, 1.0)
    for _ in range(10):
        authority = {v: sum(hub[u] for u in graph if v in graph[u]) for v in graph}
        hub = {u: sum(authority[v] for v in graph[u]) for u in graph}
        authority, hub = ({v: x / math.hypot(*s.values()) for v, x in s.items()} for s in (authority, hub))
    found = {r.node_id: (r.authority, r.hub) for r in hubs_and_authorities(*frames(spark, graph)).collect()}
    assert found == {v: (pytest.approx(authority[v]), pytest.approx(hub[v])) for v in graph}
    assert {tuple(r) for r in hubs_and_authorities(*frames(spark, {"a": [], "b": []})).collect()} == {("a", 0.0, 0.0), ("b", 0.0, 0.0)}


def distances(graph):
    counts = collections.Counter()
    for start in graph:
        seen, edge, n = {start}, {start}, 0
        while edge := {v for u in edge for v in graph[u]} - seen:
            n += 1
            seen |= edge
            counts[n] += len(edge)
    return [sum(counts[k] for k in range(1, n + 1)) for n in range(1, max(counts, default=0) + 1)]


def history_of(graph, events):
    """Each link's times, version by version."""
    by_page = collections.defaultdict(dict)
    for e in sorted(events, key=lambda e: e.update_id):
        if e.action in ("edit", "delete"):
            by_page[e.page][e.edited_at] = e
    found = set()
    for page in {*graph, *by_page}:
        held = dict.fromkeys(graph.get(page, []))
        for at, e in sorted(by_page[page].items()):
            links, error = record(f"{page}:{e.html}")[1:] if e.action == "edit" and e.html is not None else ([], None)
            links = set() if error else set(links)
            found |= {(page, v, held.pop(v), at) for v in set(held) - links}
            held |= {v: at for v in links - set(held)}
        found |= {(page, v, since, None) for v, since in held.items()}
    return found


def test_link_history(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    graph = {r.node_id: r.links for r in dump.build_dump_graph(spark, tables).collect()}
    events = spark.read.parquet(f"{tables}/page_updates.parquet").collect()
    found = versions.link_history(spark, tables).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == history_of(graph, events)
    # Links that come, stay, go and return, made up for the test.
    rng, minute = random.Random(3), lambda m: datetime.datetime(2026, 3, 1, 0, m)
    body = lambda: '<div id="bodyContent">' + "".join(f'<a href="./{v}.html">x</a>' for v in "ABC%" if rng.random() < (0.5 if v != "%" else 0.1)) + "</div>"
    events = [(i, "P", rng.choice(["edit", "edit", "edit", "delete", "view"]), rng.choice([body(), body(), None]), minute(rng.randrange(40))) for i in range(60)]
    frame = spark.createDataFrame(events + events[:9], "update_id long, page string, action string, html string, edited_at timestamp")
    first = spark.createDataFrame([("P", ["A", "Q"]), ("Q", ["P"])], "node_id string, links array<string>")
    want = history_of({"P": ["A", "Q"], "Q": ["P"]}, frame.collect())
    assert {tuple(r) for r in versions.link_times(first, frame).collect()} == want and len(want) > 10


def test_crawl_schedule(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    ranks = {r.node_id: r.rank for r in feed.pagerank(spark, tables).collect()}
    seen, latest = {}, {}
    for r in spark.read.parquet(f"{tables}/anchors.parquet").select("page", "seen_at").collect():
        seen[r.page] = max(seen.get(r.page, r.seen_at), r.seen_at)
    for r in spark.read.parquet(f"{tables}/page_updates.parquet").collect():
        latest[r.page] = max(latest.get(r.page, (r.edited_at, r.update_id, r.action)), (r.edited_at, r.update_id, r.action))
    want = {}
    for page in {*ranks, *(p for p in latest if p and "~" not in p)}:
        edited, _, action = latest.get(page, (None, None, None))
        reason = None if action == "delete" else "new" if page not in seen else "changed" if edited and edited > seen[page] else None
        if reason:
            want[page] = reason, seen.get(page), edited, pytest.approx(ranks[page], abs=1e-14) if page in ranks else None
    rows = versions.crawl_schedule(spark, tables, f"{scratch}/schedule").collect()
    assert {r.page: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 10
    files = sorted(f for f in os.listdir(f"{scratch}/schedule") if f.startswith("part-"))
    order = [r["rank"] for f in files for r in spark.read.parquet(f"{scratch}/schedule/{f}").collect()]
    key = [(x is None, -float(f"{x or 0:.11e}")) for x in order]
    assert key == sorted(key)


def test_click_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept_table(df, name)

    monkeypatch.setattr(measures, "kept_table", kept)
    pairs_within_clicks(*frames(spark, {"a": ["b"], "b": ["c"], "c": []}))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
