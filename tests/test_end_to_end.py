"""End-to-end checks that cross two independent routes to the same answer."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import graph_from_adjacency
from linkrank.operators.rank import pagerank, ranks_of
from linkrank.plans import dump, feed
from linkrank.plans.dump import rank_pages
from linkrank.streaming import feed as feed_streams


def _derived_graph(spark, tables):
    """A link graph built from the part and line-item tables: the test's own input."""
    part = spark.read.parquet(os.path.join(tables, "part.parquet"))
    items = spark.read.parquet(os.path.join(tables, "lineitem.parquet"))
    pages = part.where(F.col("p_partkey") % 10 != 0).select(F.concat(F.lit("P"), F.col("p_partkey").cast("string")).alias("node_id"))
    raw = items.where(F.col("l_partkey") % 5 != 0).select(
        F.concat(F.lit("P"), F.col("l_partkey").cast("string")).alias("src"),
        F.concat(F.lit("P"), ((F.col("l_orderkey") * 31 + F.col("l_suppkey")) % (F.col("l_partkey") + 7)).cast("string")).alias("dst"),
    )
    return pages, raw


def test_rendered_dump_ranks_like_its_graph(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pages, raw = _derived_graph(spark, tables)
    anchors = raw.groupBy("src").agg(
        F.concat_ws("", F.collect_list(F.concat(F.lit('<a href="../p/'), F.col("dst"), F.lit('.html">x</a>')))).alias("body")
    )
    lines = pages.join(anchors, pages.node_id == anchors.src, "left").select(
        F.concat(
            F.col("node_id"),
            F.lit(':<html><body><a href="./Nav.html">n</a><div id="bodyContent">'),
            F.coalesce(F.col("body"), F.lit("")),
            F.lit("</div></body></html>"),
        ).alias("value")
    )
    got = rank_pages(lines, k=3).orderBy("pos").collect()
    assert [r.node_id for r in got] == ["P0", "P5", "P3"]
    assert [round(r.rank, 10) for r in got] == [0.0315799502, 0.0307425059, 0.0296803847]
    edges = raw.where(F.col("src") != F.col("dst")).distinct()
    adjacency = pages.join(
        edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("links")), pages.node_id == F.col("src"), "left"
    ).select("node_id", F.coalesce("links", F.array().cast("array<string>")).alias("links"))
    targets = edges.select(F.col("dst").alias("node_id")).distinct().join(pages, "node_id", "left_anti")
    adjacency = adjacency.unionByName(targets.select("node_id", F.array().cast("array<string>").alias("links")))
    assert adjacency.count() == 201
    want = {r.node_id: r.rank for r in ranks_of(pagerank(graph_from_adjacency(adjacency))).collect()}
    assert want["P0"] == pytest.approx(got[0].rank, abs=1e-15)


def test_streamed_anchor_graph_equals_batch(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    batch = sorted((r.node_id, tuple(r.links)) for r in feed.build_anchor_graph(spark, tables).collect())
    streamed = sorted((r.node_id, tuple(r.links)) for r in feed_streams.stream_anchor_feed_graph(spark, tables).collect())
    assert streamed == batch


def test_streamed_hub_mentions_equal_batch(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    links = feed.drop_self_links(spark, tables).where(F.col("target") == "Main_Portal_5e0b")
    anchors = spark.read.parquet(os.path.join(tables, "anchors.parquet")).select("anchor_id", "seen_at").distinct()
    want = sorted(
        tuple(r)
        for r in links.join(anchors, "anchor_id")
        .groupBy(F.to_date("seen_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("page").alias("n_pages"))
        .collect()
    )
    got = sorted(tuple(r) for r in feed_streams.stream_hub_mentions_per_day(spark, tables).collect())
    assert got == want


def test_strict_and_lenient_agree_on_well_formed_pages(spark, data_dir):
    """On well-formed pages both extractors find the same hrefs, except that XML
    attribute names are case-sensitive: a container marked ``ID=`` is no
    container to the strict extractor."""
    tables = os.path.join(data_dir, "sf0.01")
    strict = {(r.dump_file, r.line_no): r.hrefs for r in dump.extract_body_links_strict(spark, tables).collect() if r.error is None}
    lenient = {(r.dump_file, r.line_no): r.hrefs for r in dump.extract_body_links(spark, tables).collect()}
    upper_id = {
        (r.dump_file, r.line_no)
        for r in spark.read.parquet(os.path.join(tables, "dump_lines.parquet")).where(F.col("value").contains(" ID=")).collect()
    }
    assert strict, "some pages are well-formed XHTML"
    for key, hrefs in strict.items():
        assert hrefs == ([] if key in upper_id else lenient[key])
