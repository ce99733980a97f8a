"""The release job, and comparisons of runs and of extraction modes, against plain Python."""

import collections
import os
import random
import re

import pytest

from linkrank.functions.html import lenient_hrefs
from linkrank.plans import dump, history, release

RANK_LINE = re.compile(r"\((.*),([^,]*)\)", re.DOTALL)


def parsed(rows):
    """Per run its names in order of their first lines, with place and rank."""
    runs = collections.defaultdict(dict)
    for run, line, value in sorted(rows, key=lambda r: r[1]):
        m = RANK_LINE.fullmatch(value)
        try:
            runs[run].setdefault(m[1], (line, float(m[2])))
        except (TypeError, ValueError):
            continue
    return {run: names for run, names in runs.items() if names}


def compared(rows):
    runs = parsed(rows)
    order = sorted(runs, key=str.encode)
    out = set()
    for prev, run in zip(order, order[1:]):
        a, b = runs[prev], runs[run]
        common = [v for v in b if v in a]
        diffs = [abs(b[v][1] - a[v][1]) / max(abs(b[v][1]), abs(a[v][1])) if b[v][1] or a[v][1] else 0.0 for v in common]
        same = [v for v in a if v in b] == common
        out.add((run, prev, len(common), len(b) - len(common), len(a) - len(common), same if common else None, max(diffs, default=None)))
    return out


def test_runs_against_the_one_before(spark, data_dir):
    rng = random.Random(2)
    rows = [
        (f"run-{r}", n + 1, f"({rng.choice('abcdefgh, é')}{n % 6},{rng.choice(['0.0', '1E-3', '0.25', '2', 'x'])})")
        for r in (10, 9, 2, "x") for n in range(12)
    ]
    rows += [("run-0", 1, "not a line"), ("run-3", 1, "(only,0.5)"), ("run-4", 1, "(a0,0)"), ("run-4", 2, "(a1,0)"), ("run-5", 1, "(a1,0)"), ("run-5", 3, "(a0,0)")]
    frame = spark.createDataFrame(rows, "run_id string, line_no int, value string").repartition(3)
    assert {tuple(r) for r in history.compare_with_previous(history.parse_rank_lines(frame)).collect()} == compared(rows)
    tables = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/rank_runs.parquet").select("run_id", "line_no", "value").collect()]
    assert {tuple(r) for r in history.compare_rank_run_with_previous(spark, tables).collect()} == compared(rows)


def test_release_writes_ranks_report_and_changes(spark, data_dir, scratch):
    tables, out = os.path.join(data_dir, "sf0.001"), f"{scratch}/release"
    changes = {r.node_id: r for r in release.release_dump_ranking(spark, tables, out).collect()}
    top = dump.rank_dump_top_k(spark, tables).orderBy("pos").collect()
    files = [f for f in os.listdir(f"{out}/TopKRanks") if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{out}/TopKRanks/{files[0]}", encoding="utf-8") as f:
        assert [RANK_LINE.fullmatch(line)[1] for line in f.read().splitlines()] == [r.node_id for r in top]
    report = spark.read.parquet(f"{out}/RunReport").orderBy("iteration").collect()
    for r, want in zip(report, dump.rank_dump_run_report(spark, tables).orderBy("iteration").collect(), strict=True):
        assert tuple(r) == (want.iteration, pytest.approx(want.dangling_mass, abs=1e-14), want.n_nodes)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/rank_runs.parquet").select("run_id", "line_no", "value").collect()]
    runs = parsed(rows)
    old = runs[max(runs, key=str.encode)]
    assert {v: (r.new_pos, r.old_pos) for v, r in changes.items()} == {
        v: (next((r.pos for r in top if r.node_id == v), None), old.get(v, (None,))[0]) for v in {r.node_id for r in top} | set(old)
    }
    for r in changes.values():
        sign = None if r.new_pos is None or r.old_pos is None else (r.new_pos > r.old_pos) - (r.new_pos < r.old_pos)
        assert r.change == ({-1: "up", 0: "same", 1: "down"}[sign] if sign is not None else "left" if r.new_pos is None else "entered")
    with pytest.raises(FileExistsError):
        release.release_dump_ranking(spark, tables, out)


def test_release_without_earlier_runs(spark, data_dir, scratch):
    lines = spark.createDataFrame([('A:<div id="bodyContent"><a href="./B.html">b</a></div>',)], "value string")
    none = spark.createDataFrame([], "run_id string, line_no int, value string")
    assert {(r.node_id, r.change, r.old_pos) for r in release.release(lines, none, f"{scratch}/first").collect()} == {("A", "entered", None), ("B", "entered", None)}


def test_link_census(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    want = {}
    for r in spark.read.parquet(f"{tables}/dump_lines.parquet").collect():
        n = want.setdefault(r.dump_file, [0] * 6)
        name, colon, html = r.value.partition(":")
        if not colon or not name or "~" in name:
            continue
        hrefs = lenient_hrefs(html)
        bad = [bool(re.search("%(?![0-9A-Fa-f]{2})", h)) for h in hrefs]
        n[0] += 1
        n[1] += len(hrefs)
        n[2] += sum(not b and bool(re.search(r"^\..*/[^~]+\.html$", h)) and not re.search(r"%7e[^/]*$", h, re.I) for b, h in zip(bad, hrefs))
        n[3] += sum(bool(re.match(r"[ \t\n\f\r]*(//|[A-Za-z][\w+.-]*:)", h, re.ASCII)) for h in hrefs)
        n[4] += sum("#" in h for h in hrefs)
        n[5] += sum(bad)
    assert {r[0]: [*r[1:]] for r in dump.dump_link_census(spark, tables).collect()} == want


def test_modes_side_by_side(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = {r.node_id: r for r in dump.top_k_rank_diff_between_modes(spark, tables).collect()}
    lenient, strict = dump.rank_dump_top_k(spark, tables).collect(), dump.rank_dump_top_k_strict(spark, tables).collect()
    assert {v: r.lenient_pos for v, r in rows.items() if r.lenient_pos} == {r.node_id: r.pos for r in lenient}
    assert {v: r.strict_pos for v, r in rows.items() if r.strict_pos} == {r.node_id: r.pos for r in strict}
    assert rows.keys() == {r.node_id for r in lenient + strict}
    every = {r.node_id: r.rank for r in dump.rank_dump_all_ranks(spark, tables).collect()}
    assert all(r.lenient_rank == (pytest.approx(every[v], abs=1e-15) if v in every else None) for v, r in rows.items())
    assert all(rows[r.node_id].strict_rank == pytest.approx(r.rank, abs=1e-15) for r in strict)
