"""Sources, sinks, streams and restartable ranking."""

import bz2
import datetime as dt
import os

import pytest

from linkrank.operators.graph import graph_from_adjacency
from linkrank.operators.rank import pagerank, ranks_of, top_k_ranks
from linkrank.plans.dump import rank_pages, run_ranking_job
from linkrank.plans.resumable import resumable_ranks
from linkrank.sinks.text import read_top_ranks, write_all_ranks, write_top_ranks
from linkrank.sources.dump import read_page_dump
from linkrank.streaming.ingest import ingest_dump_files
from linkrank.streaming.updates import dedupe_updates, upsert_page_state

GRAPH = [("A", ["B", "C"]), ("B", ["C", "E"]), ("C", ["A"]), ("D", []), ("E", []), ("F", ["C"])]

DUMP = [
    'A:<html><body><div id="bodyContent"><a href="./B.html">x</a><a href="./C.html">x</a></div></body></html>',
    'B:<html><body><div id="bodyContent"><a href="./C.html">x</a><a href="./E.html">x</a></div></body></html>',
    'C:<html><body><div id="bodyContent"><a href="./A.html">x</a></div></body></html>',
    "D:<html><body></body></html>",
    'F:<html><body><div id="bodyContent"><a href="../f/C.html">x</a></div></body></html>',
    "",
    "   ",
    "no separator here",
]


def test_dump_folder_plain_and_bz2(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(DUMP[:4]) + "\n")
    with bz2.open(os.path.join(scratch, "b.txt.bz2"), "wt", encoding="utf-8") as f:
        f.write("\n".join(DUMP[4:]) + "\n")
    lines = sorted(r.value for r in read_page_dump(spark, scratch).collect())
    assert lines == sorted(DUMP)


def test_dump_ranks_equal_graph_ranks(spark):
    lines = spark.createDataFrame([(v,) for v in DUMP], "value string")
    got = {r.node_id: r.rank for r in rank_pages(lines, k=100).collect()}
    g = graph_from_adjacency(spark.createDataFrame(GRAPH, "node_id string, links array<string>"))
    want = {r.node_id: r.rank for r in ranks_of(pagerank(g)).collect()}
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-15)


def test_ranking_job_end_to_end(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with bz2.open(os.path.join(src, "dump.txt.bz2"), "wt", encoding="utf-8") as f:
        f.write("\n".join(DUMP) + "\n")
    out = os.path.join(scratch, "out")
    run_ranking_job(spark, src, out, k=5)
    parts = [p for p in os.listdir(os.path.join(out, "TopKRanks")) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, "TopKRanks", parts[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert [line.rsplit(",", 1)[0][1:] for line in lines] == ["A", "C", "B", "E", "F"]
    assert float(lines[0].rsplit(",", 1)[1][:-1]) == pytest.approx(0.301103736617470, abs=1e-12)
    rejects = spark.read.parquet(os.path.join(out, "Rejects")).collect()
    assert sorted(r.reason for r in rejects) == ["no_separator", "no_separator", "no_separator"]
    report = spark.read.parquet(os.path.join(out, "RunReport")).collect()
    assert sorted((r.iteration, r.n_nodes) for r in report) == [(i, 6) for i in range(1, 11)]
    with pytest.raises(FileExistsError):
        run_ranking_job(spark, os.path.join(scratch, "no such input"), out, k=5)
    with pytest.raises(ValueError):
        run_ranking_job(spark, src, os.path.join(scratch, "never"), alpha=2.0)
    assert not os.path.exists(os.path.join(scratch, "never"))


def test_rank_text_sinks(spark, scratch):
    # Made-up names with commas, parentheses and non-ASCII letters.
    rows = [("Paris,_Texas", 0.25), ("Mercury_(planet)", 0.001), ("Zürich", 9.5e-4), ("x", 9.833146326769832e-4)]
    ranks = spark.createDataFrame(rows, "node_id string, rank double")
    top = top_k_ranks(ranks, 3)
    write_top_ranks(top, scratch)
    lines = read_top_ranks(spark, scratch).orderBy("pos").collect()
    assert [r.value for r in lines] == ["(Paris,_Texas,0.25)", "(Mercury_(planet),0.001)", "(x,9.833146326769832E-4)"]
    with pytest.raises(Exception):
        write_top_ranks(top, scratch)
    write_top_ranks(top, scratch, mode="overwrite")
    write_all_ranks(ranks.repartition(3), scratch)
    back = sorted(r.value for r in spark.read.text(os.path.join(scratch, "AllRanks")).collect())
    assert back == sorted(["(Paris,_Texas,0.25)", "(Mercury_(planet),0.001)", "(Zürich,9.5E-4)", "(x,9.833146326769832E-4)"])


def test_resume_after_stop(spark, scratch):
    adjacency = spark.createDataFrame(GRAPH, "node_id string, links array<string>")
    straight = {r.node_id: r.rank for r in resumable_ranks(spark, lambda: adjacency, os.path.join(scratch, "a")).collect()}
    state = os.path.join(scratch, "b")
    partial = resumable_ranks(spark, lambda: adjacency, state, stop_after=3)
    assert partial.count() == 6
    steps = sorted(os.listdir(os.path.join(state, "ranks")))
    assert [s.split("-")[0] for s in steps] == ["step=00001", "step=00002", "step=00003"]

    def must_not_rebuild():
        raise AssertionError("the stored graph is reused")

    resumed = {r.node_id: r.rank for r in resumable_ranks(spark, must_not_rebuild, state).collect()}
    assert len(os.listdir(os.path.join(state, "ranks"))) == 10
    for v, x in straight.items():
        assert resumed[v] == pytest.approx(x, rel=1e-9)


UPDATES_SCHEMA = "update_id BIGINT, page STRING, action STRING, html STRING, edited_at TIMESTAMP, received_at TIMESTAMP"


def _t(h):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_update_streams_restart_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [
        (1, "P", "edit", "<p>1</p>", _t(5), _t(5)),
        (2, "P", "edit", "<p>2</p>", _t(6), _t(6)),
        (2, "P", "edit", "<p>2</p>", _t(6), _t(6)),
        (3, "Q", "delete", None, _t(7), _t(7)),
    ]
    second = [
        (4, "P", "edit", "<p>late, older</p>", _t(1), _t(9)),
        (2, "P", "edit", "<p>2</p>", _t(6), _t(6)),
        (5, "Q", "edit", "<p>q</p>", _t(6), _t(10)),
        (6, "R", "edit", "<p>r1</p>", _t(8), _t(10)),
        (7, "R", "delete", None, _t(8), _t(11)),
    ]
    _land(spark, landing, first, "b1")
    def stream():
        return spark.readStream.schema(UPDATES_SCHEMA).parquet(os.path.join(landing, "*"))

    events, ck = os.path.join(scratch, "events"), os.path.join(scratch, "ck")
    pages, ck2 = os.path.join(scratch, "pages"), os.path.join(scratch, "ck2")
    assert dedupe_updates(spark, stream(), events, ck).count() == 3
    upsert_page_state(spark, stream(), pages, ck2)
    _land(spark, landing, second, "b2")
    # Restart from the same checkpoints: only the new file is read, repeats are dropped.
    got = dedupe_updates(spark, stream(), events, ck)
    assert sorted(r.update_id for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7]
    state = {r.page: (r.update_id, r.action) for r in upsert_page_state(spark, stream(), pages, ck2).collect()}
    # P keeps its newest edit; Q's older edit loses to its delete; R's tie on time goes to the greater id.
    assert state == {"P": (2, "edit"), "Q": (3, "delete"), "R": (7, "delete")}


def test_large_dump_file_is_numbered_across_splits(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    name = "my + dump é 50%.txt"
    with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
        f.writelines(f"P{i}:{'x' * (i % 97)}\r\n" for i in range(1, 3001))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        accepted, _ = ingest_dump_files(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    finally:
        spark.conf.set(key, before)
    rows = accepted.collect()
    assert {r.dump_file for r in rows} == {name}
    assert sorted((r.line_no, r.node_id) for r in rows) == [(i, f"P{i}") for i in range(1, 3001)]


def test_dump_file_ingest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "one.txt"), "w", encoding="utf-8") as f:
        f.write("A:<p/>\n\nTalk~B:<p/>\n")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    accepted, rejected = ingest_dump_files(spark, landing, out, ck)
    assert [(r.dump_file, r.line_no, r.node_id) for r in accepted.collect()] == [("one.txt", 1, "A")]
    with open(os.path.join(landing, "two.txt"), "w", encoding="utf-8") as f:
        f.write(":x\nC:<p/>\n")
    accepted, rejected = ingest_dump_files(spark, landing, out, ck)
    assert sorted((r.dump_file, r.line_no, r.node_id) for r in accepted.collect()) == [("one.txt", 1, "A"), ("two.txt", 2, "C")]
    assert sorted((r.dump_file, r.line_no, r.error) for r in rejected.collect()) == [
        ("one.txt", 2, "no_separator"),
        ("one.txt", 3, "bad_name"),
        ("two.txt", 1, "bad_name"),
    ]
