"""The dump jobs against a plain-Python model of the link rules (sf0.01)."""

import collections
import os
import re
import urllib.parse

import pytest

from linkrank.functions.html import lenient_hrefs
from linkrank.plans import dump
from linkrank.streaming import updates

PATTERN = re.compile(r"^\..*/([^~]+)\.html$")
MALFORMED = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode(href):
    if MALFORMED.search(href):
        return None
    return urllib.parse.unquote(href.replace("+", " "), encoding="utf-8", errors="replace")


def target(decoded):
    m = PATTERN.match(decoded)
    return m.group(1) if m else None


def record(value):
    """(node_id, links or None, error) of one dump line under the lenient rules."""
    if ":" not in value:
        return None, None, "no_separator"
    name, html = value.split(":", 1)
    if name == "" or "~" in name:
        return name, None, "bad_name"
    hrefs = lenient_hrefs(html)
    decoded = [decode(h) for h in hrefs]
    if any(d is None for d in decoded):
        return name, None, "bad_escape"
    links = sorted({t for t in (target(d) for d in decoded) if t is not None and t != name})
    return name, links, None


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def lines(spark, tables):
    return [(r.dump_file, r.line_no, r.value) for r in spark.read.parquet(os.path.join(tables, "dump_lines.parquet")).collect()]


@pytest.fixture(scope="module")
def model(lines):
    records = {(f, n): record(v) for f, n, v in lines}
    accepted = collections.defaultdict(list)
    for name, links, error in records.values():
        if error is None:
            accepted[name].append(links)
    graph = {}
    for name, lists in accepted.items():
        non_empty = [lst for lst in lists if lst]
        graph[name] = min(non_empty) if non_empty else []
    for lists in accepted.values():
        for lst in lists:
            for t in lst:
                graph.setdefault(t, [])
    return records, accepted, graph


def test_dump_graph(spark, tables, model):
    _, _, graph = model
    got = {r.node_id: list(r.links) for r in dump.build_dump_graph(spark, tables).collect()}
    assert got == graph


def test_rejects(spark, tables, model):
    records, _, _ = model
    want = sorted((f, n, name if error != "no_separator" else None, error) for (f, n), (name, _, error) in records.items() if error)
    got = sorted(tuple(r) for r in dump.split_rejects(spark, tables).collect())
    assert got == want


def test_merge_duplicates_and_red_links(spark, tables, model):
    _, accepted, graph = model
    want = {}
    for name, lists in accepted.items():
        if len(lists) >= 2:
            non_empty = [lst for lst in lists if lst]
            want[name] = (len(lists), min(non_empty) if non_empty else [], sorted({t for lst in lists for t in lst}))
    got = {r.node_id: (r.n_records, list(r.links), list(r.all_targets)) for r in dump.merge_duplicate_pages(spark, tables).collect()}
    assert got == want
    referrers = collections.Counter(t for links in graph.values() for t in links)
    red = {v: referrers[v] for v in graph if v not in accepted}
    assert {r.node_id: r.n_referrers for r in dump.red_link_targets(spark, tables).collect()} == red


def test_link_stats_and_header_links(spark, tables, lines):
    stats, header = {}, {}
    for f, n, value in lines:
        if ":" not in value:
            continue
        name, html = value.split(":", 1)
        if name == "" or "~" in name:
            continue
        hrefs = lenient_hrefs(html)
        decoded = [decode(h) for h in hrefs]
        resolved = [t for t in (target(d) for d in decoded if d is not None) if t is not None]
        stats[(f, n)] = (len(hrefs), sum(d is None for d in decoded), len(resolved),
                         sum(t == name for t in resolved), len({t for t in resolved if t != name}))
        heads = []
        for h in lenient_hrefs(html, element_id="mw-head"):
            d = decode(h)
            if d is None:
                continue
            t = re.split(r"[#?]", d.rsplit("/", 1)[-1], maxsplit=1)[0]
            t = t[:-5] if t.endswith(".html") else t
            if t:
                heads.append(t)
        header[(f, n)] = heads
    got = {(r.dump_file, r.line_no): (r.n_body_hrefs, r.n_bad_escape, r.n_resolved, r.n_self, r.n_targets)
           for r in dump.page_link_stats(spark, tables).collect()}
    assert got == stats
    got = {(r.dump_file, r.line_no): list(r.targets) for r in dump.extract_header_links(spark, tables).collect()}
    assert got == header


def test_update_rejects_and_link_changes(spark, tables, model):
    _, _, graph = model
    events = {}
    for r in spark.read.parquet(os.path.join(tables, "page_updates.parquet")).collect():
        events[r.update_id] = r
    rejects = {}
    for e in events.values():
        if e.action != "edit":
            continue
        if e.page == "" or "~" in e.page:
            rejects[e.update_id] = "bad_name"
        elif e.html is None:
            rejects[e.update_id] = "no_html"
        elif any(decode(h) is None for h in lenient_hrefs(e.html)):
            rejects[e.update_id] = "bad_escape"
    got = {r.update_id: r.reason for r in updates.stream_update_rejects(spark, tables).collect()}
    assert got == rejects
    by_page = collections.defaultdict(list)
    for e in events.values():
        by_page[e.page].append(e)
    want = {}
    for page, evs in by_page.items():
        prev = graph.get(page, [])
        for e in sorted(evs, key=lambda x: (x.edited_at, x.update_id)):
            links = []
            if e.action == "edit" and e.html is not None:
                _, rec_links, error = record(e.page + ":" + e.html)
                links = rec_links if error is None else []
            want[e.update_id] = (sorted(set(links) - set(prev)), sorted(set(prev) - set(links)))
            prev = links
    got = {r.update_id: (list(r.added), list(r.removed)) for r in updates.stream_link_changes(spark, tables).collect()}
    assert got == want


def model_ranks(graph, alpha=0.15, iterations=10):
    """Power iteration in plain Python: (ranks after the last step, dangling mass used by each step)."""
    nodes = sorted(graph)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    trace = []
    for _ in range(iterations):
        d = sum(r[v] for v in nodes if not graph[v])
        trace.append(d)
        m = dict.fromkeys(nodes, 0.0)
        for u, ts in graph.items():
            for t in ts:
                m[t] += r[u] / len(ts)
        r = {v: alpha / n + (1 - alpha) * (d / n + m[v]) for v in nodes}
    return r, trace


def best(ranks, k):
    return sorted(ranks, key=lambda v: (round(ranks[v], 13), v.encode()), reverse=True)[:k]


def graph_of(values, strict=False):
    from linkrank.functions.html import strict_hrefs

    accepted = collections.defaultdict(list)
    for value in values:
        if ":" not in value:
            continue
        name, html = value.split(":", 1)
        if name == "" or "~" in name:
            continue
        if strict:
            hrefs = strict_hrefs(html)
            if hrefs is None:
                continue
            decoded = [decode(h) if decode(h) is not None else h for h in hrefs]
        else:
            decoded = [decode(h) for h in lenient_hrefs(html)]
            if any(d is None for d in decoded):
                continue
        accepted[name].append(sorted({t for t in (target(d) for d in decoded) if t is not None and t != name}))
    graph = {}
    for name, lists in accepted.items():
        non_empty = [lst for lst in lists if lst]
        graph[name] = min(non_empty) if non_empty else []
    for lists in accepted.values():
        for lst in lists:
            for t in lst:
                graph.setdefault(t, [])
    return graph


def test_dump_ranking_jobs(spark, tables, lines, model):
    _, _, graph = model
    ranks, trace = model_ranks(graph)
    got = {r.node_id: r.rank for r in dump.rank_dump_all_ranks(spark, tables).collect()}
    assert got.keys() == ranks.keys()
    for v, x in ranks.items():
        assert got[v] == pytest.approx(x, abs=1e-13)
    top = [r.node_id for r in dump.rank_dump_top_k(spark, tables).orderBy("pos").collect()]
    assert top == best(ranks, 100)
    report = dump.rank_dump_run_report(spark, tables).orderBy("iteration").collect()
    assert [r.iteration for r in report] == list(range(1, 11))
    assert all(r.n_nodes == len(graph) for r in report)
    assert [r.dangling_mass for r in report] == pytest.approx(trace, abs=1e-13)
    custom, _ = model_ranks(graph, 0.3, 25)
    got = dump.rank_dump_custom_parameters(spark, tables).orderBy("pos").collect()
    assert [r.node_id for r in got] == best(custom, 50)
    strict_graph = graph_of([v for _, _, v in lines], strict=True)
    strict_ranks, _ = model_ranks(strict_graph)
    got = dump.rank_dump_top_k_strict(spark, tables).orderBy("pos").collect()
    assert [r.node_id for r in got] == best(strict_ranks, 100)


def test_ranks_after_the_update_stream(spark, tables, lines):
    events = {r.update_id: r for r in spark.read.parquet(os.path.join(tables, "page_updates.parquet")).collect()}
    latest = {}
    for e in events.values():
        if e.page not in latest or (e.edited_at, e.update_id) > (latest[e.page].edited_at, latest[e.page].update_id):
            latest[e.page] = e
    kept = [v for _, _, v in lines if ":" not in v or v.split(":", 1)[0] not in latest]
    edited = [p + ":" + e.html for p, e in latest.items() if e.action == "edit"]
    after, _ = model_ranks(graph_of(kept + edited))
    got = updates.stream_current_graph_ranks(spark, tables).orderBy("pos").collect()
    assert [r.node_id for r in got] == best(after, 100)
    before, _ = model_ranks(graph_of([v for _, _, v in lines]))
    delta = {v: after.get(v, 0.0) - before.get(v, 0.0) for v in set(after) | set(before)}
    want = sorted(delta, key=lambda v: (round(abs(delta[v]), 13), v.encode()), reverse=True)[:100]
    got = updates.rank_change_after_updates(spark, tables).orderBy("pos").collect()
    assert [r.node_id for r in got] == want
    assert [r.delta for r in got] == pytest.approx([delta[v] for v in want], abs=1e-13)


def test_convergence_report(spark, tables, model):
    _, _, graph = model
    prev, _ = model_ranks(graph, iterations=0)
    rows = dump.rank_dump_convergence_report(spark, tables, iterations=12).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, 13))
    for r in rows:
        cur, trace = model_ranks(graph, iterations=r.iteration)
        assert r.dangling_mass == pytest.approx(trace[-1], abs=1e-13)
        assert r.l1_change == pytest.approx(sum(abs(cur[v] - prev[v]) for v in cur), abs=1e-12)
        prev = cur
