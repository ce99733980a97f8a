"""Streaming jobs over the crawler's anchor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.links import has_malformed_escape, is_valid_name, link_target, url_decode
from linkrank.functions.text import utc_date
from linkrank.operators.feed import BODY_CONTAINER, is_body_anchor
from linkrank.operators.graph import graph_from_edges
from linkrank.session import work_dir
from linkrank.sinks.epochs import EpochTable
from linkrank.streaming.sources import for_each_epoch, run_available, table_stream
from linkrank.streaming.updates import keep_newest

HUB_PAGE = "Main_Portal_5e0b"  # the wiki's main portal, the feed's best-linked page
PAGE_STATE_SCHEMA = "page STRING, rejected BOOLEAN, targets ARRAY<STRING>"


def maintain_page_links(spark: SparkSession, anchors: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Keep, per crawled page, whether it is rejected and its distinct resolved body targets.

    An update-mode aggregation by page holds the running state; each
    micro-batch adds the new rows of the pages it touches to an epoch-committed table.
    A page whose bad escape arrives late becomes rejected, which removes its
    links from the graph built from the table.
    """
    body = is_body_anchor(BODY_CONTAINER)
    target = link_target(url_decode("href"))
    per_page = anchors.groupBy("page").agg(
        F.coalesce(F.bool_or(body & has_malformed_escape("href")), F.lit(False)).alias("rejected"),
        F.collect_set(F.when(body & (target != F.col("page")), target)).alias("targets"),
    )
    return keep_newest(spark, per_page, ["page"], PAGE_STATE_SCHEMA, table_dir, checkpoint)


def graph_from_page_links(page_links: DataFrame):
    """The anchor graph from the per-page state table."""
    accepted = page_links.where(is_valid_name("page") & ~F.col("rejected"))
    pages = accepted.select(F.col("page").alias("node_id"))
    edges = accepted.select(F.col("page").alias("src"), F.explode("targets").alias("dst"))
    return graph_from_edges(pages, edges)


def stream_anchor_feed_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anchor graph maintained incrementally from the streamed feed."""
    root = work_dir(spark, "anchor-graph-stream")
    state = maintain_page_links(spark, table_stream(spark, tables_dir, "anchors"), f"{root}/pages", f"{root}/checkpoint")
    return graph_from_page_links(state).adjacency()


def stream_hub_mentions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of body links to the main hub page from the streamed feed.

    Each anchor is kept once (stream deduplication by ``anchor_id``) in an
    append-only table of hub links; pages found rejected are recorded in a
    second table. The daily counts leave out rejected pages, whenever their
    bad escape arrived.
    """
    root = work_dir(spark, "hub-mentions")
    hub_links = EpochTable(spark, f"{root}/hub_links", "anchor_id BIGINT, page STRING, day DATE")
    rejected = EpochTable(spark, f"{root}/rejected", "page STRING")
    to_hub = (link_target(url_decode("href")) == F.lit(HUB_PAGE)) & (F.col("page") != F.lit(HUB_PAGE))
    # Only anchors that count are remembered by the stream.
    anchors = table_stream(spark, tables_dir, "anchors").where(is_body_anchor(BODY_CONTAINER)).select(
        "anchor_id", "page", utc_date("seen_at").alias("day"), to_hub.alias("to_hub"), has_malformed_escape("href").alias("malformed")
    )
    anchors = anchors.where("to_hub OR malformed").dropDuplicates(["anchor_id"])

    def route(batch: DataFrame, epoch: int) -> None:
        hub_links.write(batch.where("to_hub").select("anchor_id", "page", "day"), epoch)
        rejected.write(batch.where("malformed").select("page").distinct(), epoch)

    run_available(anchors.writeStream.foreachBatch(for_each_epoch(route)), f"{root}/checkpoint")
    links = hub_links.read().join(rejected.read().distinct(), "page", "left_anti")
    return links.groupBy("day").agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("page").alias("n_pages"))
