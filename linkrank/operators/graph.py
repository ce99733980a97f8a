"""The directed link graph and its basic measures.

A :class:`Graph` holds two DataFrames: ``nodes(node_id, out_degree)`` and
``edges(src, dst)``. The graph is simple (no repeated edges, no self-loops);
every edge endpoint is a node, and a node with ``out_degree = 0`` dangles.
Ranking and the graph measures work on the edge table, which spreads a
high-degree node over many tasks; the ``node_id, links`` adjacency form is
produced only when asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_links():
    """An empty ``array<string>`` literal."""
    return F.array().cast(T.ArrayType(T.StringType()))


@dataclass
class Graph:
    nodes: DataFrame  # node_id STRING, out_degree INT
    edges: DataFrame  # src STRING, dst STRING
    pages: DataFrame | None = None  # node_id of the pages the graph was built from (accepted pages)
    adjacency_table: DataFrame | None = None  # node_id, links, when the builder already has it

    def adjacency(self) -> DataFrame:
        """One row per node: ``node_id`` and its targets sorted ascending (empty when dangling)."""
        if self.adjacency_table is not None:
            return self.adjacency_table
        lists = self.edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("links"))
        return self.nodes.join(lists, self.nodes.node_id == lists.src, "left").select(
            "node_id", F.coalesce(F.col("links"), empty_links()).alias("links")
        )


def graph_from_adjacency(adjacency: DataFrame, pages: DataFrame | None = None) -> Graph:
    """Graph from ``node_id, links`` rows (one per node, links distinct and without self)."""
    nodes = adjacency.select("node_id", F.size("links").alias("out_degree"))
    edges = adjacency.select(F.col("node_id").alias("src"), F.explode("links").alias("dst"))
    return Graph(nodes=nodes, edges=edges, pages=pages, adjacency_table=adjacency)


def graph_from_edges(pages: DataFrame, edges: DataFrame) -> Graph:
    """Graph whose nodes are ``pages.node_id`` plus every edge target.

    ``edges`` must be distinct, free of self-loops, and only leave pages.
    Out-degrees are counted with a partial aggregation, so a page with many
    links does not land on one task before it is reduced.
    """
    ids = pages.select("node_id").unionByName(edges.select(F.col("dst").alias("node_id")))
    node_ids = ids.distinct()
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))
    nodes = node_ids.join(degrees, node_ids.node_id == degrees.src, "left").select(
        "node_id", F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree")
    )
    return Graph(nodes=nodes, edges=edges, pages=pages.select("node_id"))


def merge_duplicate_pages(records: DataFrame) -> DataFrame:
    """One adjacency row per name from accepted records ``node_id, links``.

    Several records with one name keep a single list, never a union: the
    smallest non-empty sorted list in element-wise binary order (an empty list
    only when all are empty). Every target of every record, losing lists
    included, becomes a node; a target without a record of its own dangles.
    The lists are reduced with a partial ``min`` aggregation, so a name with
    many records, or a target linked from everywhere, is pre-reduced map-side.
    """
    return merged_nodes(records).select("node_id", "links")


def merged_nodes(records: DataFrame) -> DataFrame:
    """:func:`merge_duplicate_pages` with ``is_page``: whether the node has a record of its own."""
    no_links = F.lit(None).cast(T.ArrayType(T.StringType()))
    # One generator pass emits the record itself and each of its targets, so
    # the records (and whatever produced them) are read once.
    entries = F.concat(
        F.array(F.struct(F.col("node_id").alias("node_id"), F.col("links").alias("links"), F.lit(True).alias("is_page"))),
        F.transform(
            "links", lambda t: F.struct(t.alias("node_id"), no_links.alias("links"), F.lit(False).alias("is_page"))
        ),
    )
    merged = (
        records.select(F.explode(entries).alias("e"))
        .select("e.*")
        .groupBy("node_id")
        .agg(
            F.min(F.when(F.size("links") > 0, F.col("links"))).alias("links"),
            F.bool_or("is_page").alias("is_page"),
        )
    )
    return merged.select("node_id", F.coalesce(F.col("links"), empty_links()).alias("links"), "is_page")


def count_nodes(graph: Graph) -> DataFrame:
    """One row: ``n_nodes``, ``n_edges`` and ``n_dangling``."""
    return graph.nodes.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("n_edges"),
        F.count(F.when(F.col("out_degree") == 0, F.lit(1))).alias("n_dangling"),
    )


def out_degrees(graph: Graph) -> DataFrame:
    """``node_id, out_degree, is_dangling`` for every node."""
    return graph.nodes.select("node_id", "out_degree", (F.col("out_degree") == 0).alias("is_dangling"))


def in_degrees(graph: Graph) -> DataFrame:
    """``node_id, in_degree``: distinct pages linking to each node (0 for none)."""
    counts = graph.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    return graph.nodes.join(counts, graph.nodes.node_id == counts.dst, "left").select(
        "node_id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("long").alias("in_degree")
    )
