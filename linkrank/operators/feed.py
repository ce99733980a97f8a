"""Link rules and graph building over the crawler's anchor feed.

The feed has one row per anchor: ``anchor_id, page, href, container,
position, seen_at``. It is delivered at least once, so a record may arrive
twice, identical in every column. Steps that count anchors deduplicate by
``anchor_id``; steps that only ask *whether* something occurs do not need to.

A body anchor is one with ``container = 'bodyContent'`` and a non-NULL href.
Under the default policy a page holding one body href with a malformed
percent escape is rejected whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import (
    has_malformed_escape,
    is_valid_name,
    link_target,
    url_decode,
    url_decode_keep_raw,
)
from linkrank.operators.graph import Graph, graph_from_edges

BODY_CONTAINER = "bodyContent"


def is_body_anchor(container: str = BODY_CONTAINER) -> Column:
    return F.col("container").eqNullSafe(container) & F.col("href").isNotNull()


def body_anchors(anchors: DataFrame, container: str = BODY_CONTAINER, drop_repeats: bool = True) -> DataFrame:
    """Body anchors with non-NULL href, each ``anchor_id`` once unless repeats may stay."""
    found = anchors.where(is_body_anchor(container))
    return found.dropDuplicates(["anchor_id"]) if drop_repeats else found


def page_rejections(anchors: DataFrame, container: str = BODY_CONTAINER) -> DataFrame:
    """``page, page_rejected`` for every page of the feed (partial aggregation by page)."""
    bad = is_body_anchor(container) & has_malformed_escape("href")
    return anchors.groupBy("page").agg(F.coalesce(F.bool_or(bad), F.lit(False)).alias("page_rejected"))


def decode_link_targets(
    anchors: DataFrame, container: str = BODY_CONTAINER, drop_repeats: bool = True
) -> DataFrame:
    """``anchor_id, page, decoded, page_rejected`` per body anchor; ``decoded`` is NULL when malformed."""
    decoded = body_anchors(anchors, container, drop_repeats).select(
        "anchor_id", "page", url_decode("href").alias("decoded")
    )
    rejected = (
        anchors.where(is_body_anchor(container) & has_malformed_escape("href")).select("page").distinct()
        .withColumn("page_rejected", F.lit(True))
    )
    return decoded.join(rejected, "page", "left").select(
        "anchor_id", "page", "decoded", F.coalesce(F.col("page_rejected"), F.lit(False)).alias("page_rejected")
    )


def decode_links_keep_raw(anchors: DataFrame, container: str = BODY_CONTAINER) -> DataFrame:
    """``anchor_id, page, decoded, raw``: a malformed href stays as it is (``raw``) and rejects nothing."""
    return body_anchors(anchors, container).select(
        "anchor_id",
        "page",
        url_decode_keep_raw("href").alias("decoded"),
        has_malformed_escape("href").alias("raw"),
    )


def resolve_link_targets(
    anchors: DataFrame, container: str = BODY_CONTAINER, drop_repeats: bool = True
) -> DataFrame:
    """``anchor_id, page, target`` for decodable body anchors of accepted pages that name an article."""
    decoded = decode_link_targets(anchors, container, drop_repeats)
    return decoded.where(~F.col("page_rejected")).select(
        "anchor_id", "page", link_target("decoded").alias("target")
    ).where(F.col("target").isNotNull())


def drop_self_links(resolved: DataFrame) -> DataFrame:
    """Resolved links whose target differs from the page (exact binary comparison)."""
    return resolved.where(F.col("target") != F.col("page"))


def dedupe_links(non_self: DataFrame) -> DataFrame:
    """``page, links, n_links``: distinct targets per page, sorted ascending."""
    return non_self.groupBy("page").agg(F.array_sort(F.collect_set("target")).alias("links")).select(
        "page", "links", F.size("links").alias("n_links")
    )


def anchor_graph(anchors: DataFrame, container: str = BODY_CONTAINER) -> Graph:
    """The link graph of the feed.

    Pages: distinct non-empty ``page`` names without ``~`` that are not
    rejected. Edges: distinct (page, target) pairs of their body links,
    without self-links. Nodes: the pages plus every target. Repeated
    deliveries change nothing, so no per-anchor deduplication is needed; every
    step is an aggregation with a map-side partial phase, so a hub target or a
    long page is reduced before it is shuffled.
    """
    feed = anchors.select("page", "href", "container")
    status = page_rejections(feed, container)
    pages = (
        status.where(is_valid_name("page") & ~F.col("page_rejected"))
        .select(F.col("page").alias("node_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    links = (
        feed.where(is_body_anchor(container) & is_valid_name("page"))
        .select(F.col("page").alias("src"), link_target(url_decode("href")).alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
        .distinct()
    )
    # Persisted lazily: the node table and the ranking both read the pages and edges.
    edges = links.join(pages, links.src == pages.node_id, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    return graph_from_edges(pages, edges)
