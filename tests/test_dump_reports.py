"""Reports over a small page dump, with expected values written out by hand."""

import os

import pytest

from linkrank.plans import dump

LINES = [
    ("one", 1, 'A:<div id="bodyContent"><a href="./B.html">x</a><a href="./R.html">x</a></div>'),
    ("one", 2, "no separator"),
    ("one", 3, "Talk~A:<p>é</p>"),
    ("two", 1, 'B:<div id="bodyContent"><a href="./100%.html">x</a></div>'),
    ("two", 2, 'C:<div id="bodyContent"><a href="./R.html">x</a></div>'),
    ("two", 3, "no separator"),
]


@pytest.fixture
def tables(spark, scratch):
    lines = spark.createDataFrame(LINES, "dump_file string, line_no long, value string")
    lines.write.parquet(os.path.join(scratch, "dump_lines.parquet"))
    return scratch


def test_rejects_by_reason(spark, tables):
    rows = {r.reason: (r.n_lines, r.n_names) for r in dump.reject_reason_summary(spark, tables).collect()}
    assert rows == {"no_separator": (2, 0), "bad_name": (1, 1), "bad_escape": (1, 1)}


def test_file_stats(spark, tables):
    rows = {r.dump_file: r for r in dump.dump_file_stats(spark, tables).collect()}
    assert {f: (r.n_lines, r.n_bytes, r.max_line_bytes, r.n_rejected) for f, r in rows.items()} == {
        "one": (3, 106, 78, 2),
        "two": (3, 123, 57, 2),
    }


def test_missing_pages_and_repeated_lines(spark, tables):
    missing = dump.red_link_targets(spark, tables)
    assert {r.node_id: r.n_referrers for r in missing.collect()} == {"R": 2, "B": 1}
    repeated = dump.repeated_dump_lines(spark, tables)
    assert [tuple(r) for r in repeated.collect()] == [(None, 2, 12)]


@pytest.mark.parametrize("job", [dump.red_link_targets, dump.merge_duplicate_pages, dump.build_dump_graph])
def test_pages_are_parsed_once(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
