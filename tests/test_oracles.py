"""Each job against its expected-result SQL, run in DuckDB over the same tables (sf0.01)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from linkrank.plans import dump, dump_sql, feed, feed_sql, history, history_sql
from linkrank.streaming import updates, updates_sql

CASES = {
    "split_page_records": (dump.split_page_records, dump_sql.SPLIT_PAGE_RECORDS),
    "filter_page_names": (dump.filter_page_names, dump_sql.FILTER_PAGE_NAMES),
    "repeated_dump_lines": (dump.repeated_dump_lines, dump_sql.REPEATED_DUMP_LINES),
    "decode_link_targets": (feed.decode_link_targets, feed_sql.DECODE_LINK_TARGETS),
    "decode_links_keep_raw": (feed.decode_links_keep_raw, feed_sql.DECODE_LINKS_KEEP_RAW),
    "resolve_link_targets": (feed.resolve_link_targets, feed_sql.RESOLVE_LINK_TARGETS),
    "drop_self_links": (feed.drop_self_links, feed_sql.DROP_SELF_LINKS),
    "dedupe_links": (feed.dedupe_links, feed_sql.DEDUPE_LINKS),
    "self_link_report": (feed.self_link_report, feed_sql.SELF_LINK_REPORT),
    "bad_escape_pages": (feed.bad_escape_pages, feed_sql.BAD_ESCAPE_PAGES),
    "href_form_census": (feed.href_form_census, feed_sql.HREF_FORM_CENSUS),
    "container_anchor_counts": (feed.container_anchor_counts, feed_sql.CONTAINER_ANCHOR_COUNTS),
    "redelivered_anchors": (feed.redelivered_anchors, feed_sql.REDELIVERED_ANCHORS),
    "crawl_page_spans": (feed.crawl_page_spans, feed_sql.CRAWL_PAGE_SPANS),
    "namespace_link_census": (feed.namespace_link_census, feed_sql.NAMESPACE_LINK_CENSUS),
    "build_anchor_graph": (feed.build_anchor_graph, feed_sql.BUILD_ANCHOR_GRAPH),
    "count_nodes": (feed.count_nodes, feed_sql.COUNT_NODES),
    "out_degrees": (feed.out_degrees, feed_sql.OUT_DEGREES),
    "in_degrees": (feed.in_degrees, feed_sql.IN_DEGREES),
    "out_degree_histogram": (feed.out_degree_histogram, feed_sql.OUT_DEGREE_HISTOGRAM),
    "dangling_pages": (feed.dangling_pages, feed_sql.DANGLING_PAGES),
    "orphan_pages": (feed.orphan_pages, feed_sql.ORPHAN_PAGES),
    "top_in_linked_pages": (feed.top_in_linked_pages, feed_sql.TOP_IN_LINKED_PAGES),
    "reciprocal_links": (feed.reciprocal_links, feed_sql.RECIPROCAL_LINKS),
    "init_ranks": (feed.init_ranks, feed_sql.INIT_RANKS),
    "rank_contributions": (feed.rank_contributions, feed_sql.RANK_CONTRIBUTIONS),
    "sum_contributions": (feed.sum_contributions, feed_sql.SUM_CONTRIBUTIONS),
    "dangling_mass": (feed.dangling_mass, feed_sql.DANGLING_MASS),
    "pagerank_step": (feed.pagerank_step, feed_sql.PAGERANK_STEP),
    "pagerank": (feed.pagerank, feed_sql.PAGERANK),
    "top_k_ranks": (feed.top_k_ranks, feed_sql.TOP_K_RANKS),
    "reachable_from_hub": (feed.reachable_from_hub, feed_sql.REACHABLE_FROM_HUB),
    "parse_rank_output_lines": (history.parse_rank_output_lines, history_sql.PARSE_RANK_OUTPUT_LINES),
    "rank_run_stability": (history.rank_run_stability, history_sql.RANK_RUN_STABILITY),
    "compare_rank_runs": (history.compare_rank_runs, history_sql.COMPARE_RANK_RUNS),
    "stream_dedupe_updates": (updates.stream_dedupe_updates, updates_sql.STREAM_DEDUPE_UPDATES),
    "stream_page_state_upsert": (updates.stream_page_state_upsert, updates_sql.STREAM_PAGE_STATE_UPSERT),
    "stream_edits_per_hour": (updates.stream_edits_per_hour, updates_sql.STREAM_EDITS_PER_HOUR),
    "stream_late_update_report": (updates.stream_late_update_report, updates_sql.STREAM_LATE_UPDATE_REPORT),
}

TABLES = ["anchors", "dump_lines", "page_updates", "rank_runs", "namespaces"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 12)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'sf0.01', t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, duck, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_dir, "sf0.01"))
    got = _rows(df.collect())
    cur = duck.execute(sql)
    want = _rows(cur.fetchall())
    assert [c[0] for c in cur.description] == df.columns
    assert got == want
