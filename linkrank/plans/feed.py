"""Jobs over the crawler's anchor feed (table ``anchors``).

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import feed as feed_ops
from linkrank.operators.graph import count_nodes as count_graph_nodes
from linkrank.operators.graph import in_degrees as graph_in_degrees
from linkrank.operators.graph import out_degrees as graph_out_degrees
from linkrank.operators.graph import Graph
from linkrank.operators.rank import rank_contributions as send_mass
from linkrank.operators.rank import top_k_ranks as best_ranks
from linkrank.operators.rank import (
    DEFAULT_ALPHA,
    DEFAULT_ITERATIONS,
    DEFAULT_K,
    PowerIteration,
    rank_order,
    ranks_of,
    top_k,
    top_n_per_group,
    trace_frame,
)
from linkrank.functions.text import casefold, utc_date
from linkrank.sinks.text import read_top_ranks, write_all_ranks, write_top_ranks
from linkrank.session import work_dir
from linkrank.sources.tables import read_table

HUB_PAGE = "Main_Portal_5e0b"  # the wiki's main portal, the feed's best-linked page


def _anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "anchors")


def _graph(spark: SparkSession, tables_dir: str):
    return feed_ops.anchor_graph(_anchors(spark, tables_dir))


# ---------------------------------------------------------------- link rules


def decode_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body hrefs URL-decoded; a page with any malformed escape is rejected whole."""
    return feed_ops.decode_link_targets(_anchors(spark, tables_dir))


def decode_links_keep_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body hrefs URL-decoded; a malformed one is kept as it is and flagged ``raw``."""
    return feed_ops.decode_links_keep_raw(_anchors(spark, tables_dir))


def resolve_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded body hrefs of accepted pages reduced to article names."""
    return feed_ops.resolve_link_targets(_anchors(spark, tables_dir))


def drop_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links without those pointing back at their own page."""
    return feed_ops.drop_self_links(feed_ops.resolve_link_targets(_anchors(spark, tables_dir)))


def dedupe_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its distinct non-self targets as a sorted list."""
    return feed_ops.dedupe_links(feed_ops.drop_self_links(feed_ops.resolve_link_targets(_anchors(spark, tables_dir))))


def self_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to themselves and how many such anchors they hold."""
    resolved = feed_ops.resolve_link_targets(_anchors(spark, tables_dir))
    return (
        resolved.where(F.col("target") == F.col("page"))
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("n_self_links"))
    )


def bad_escape_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages rejected for a malformed escape, with their bad and total body hrefs."""
    body = feed_ops.body_anchors(_anchors(spark, tables_dir))
    bad = feed_ops.has_malformed_escape("href")
    return (
        body.groupBy("page")
        .agg(F.count(F.when(bad, F.lit(1))).alias("n_bad"), F.count(F.lit(1)).alias("n_body"))
        .where(F.col("n_bad") > 0)
    )


def href_form_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor classified by what the link rules make of it."""
    anchors = _anchors(spark, tables_dir).dropDuplicates(["anchor_id"])
    decoded = feed_ops.url_decode("href")
    cls = (
        F.when(F.col("href").isNull(), "no_href")
        .when(~F.col("container").eqNullSafe(feed_ops.BODY_CONTAINER), "outside_body")
        .when(decoded.isNull(), "bad_escape")
        .when(feed_ops.link_target(decoded).isNotNull(), "resolved")
        .otherwise("unresolved")
    )
    return (
        anchors.select(cls.alias("class"), "page")
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("n_anchors"), F.countDistinct("page").alias("n_pages"))
    )


def namespace_link_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per namespace prefix, crawled pages and body links that fall in it."""
    anchors = _anchors(spark, tables_dir)
    ns = read_table(spark, tables_dir, "namespaces").where(F.col("prefix") != "").select("ns_id", "prefix")
    # The prefix of a namespaced name is the text before its first "~"; only the
    # listed prefixes are kept, so the per-prefix counts are bounded by the
    # namespace list, a fixed handful of rows that is broadcast.
    listed = F.broadcast(ns.select("prefix"))
    page_ns = (
        anchors.select("page").distinct().where(F.instr("page", "~") > 0)
        .select(F.substring_index("page", "~", 1).alias("prefix"))
        .join(listed, "prefix", "left_semi")
    )
    n_pages = page_ns.groupBy("prefix").agg(F.count(F.lit(1)).alias("n_pages"))
    body = feed_ops.body_anchors(anchors)
    last = F.regexp_extract(feed_ops.url_decode("href"), r"([^/]*)$", 1)
    link_ns = (
        body.select("anchor_id", last.alias("name"))
        .where(F.instr("name", "~") > 0)
        .select("anchor_id", F.substring_index("name", "~", 1).alias("prefix"))
        .join(listed, "prefix", "left_semi")
    )
    n_links = link_ns.groupBy("prefix").agg(F.count(F.lit(1)).alias("n_links"))
    return (
        ns.join(n_pages, "prefix", "left")
        .join(n_links, "prefix", "left")
        .select(
            "ns_id",
            "prefix",
            F.coalesce(F.col("n_pages"), F.lit(0)).cast("long").alias("n_pages"),
            F.coalesce(F.col("n_links"), F.lit(0)).cast("long").alias("n_links"),
        )
    )


# ---------------------------------------------------------------- feed statistics


def container_anchor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors, pages and hrefless anchors per enclosing block."""
    anchors = _anchors(spark, tables_dir).dropDuplicates(["anchor_id"])
    return anchors.groupBy("container").agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.countDistinct("page").alias("n_pages"),
        F.count(F.when(F.col("href").isNull(), F.lit(1))).alias("n_no_href"),
    )


def redelivered_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of ``seen_at``: rows, distinct anchors and repeated deliveries."""
    day = utc_date("seen_at")
    per_id = (
        _anchors(spark, tables_dir)
        .groupBy(day.alias("day"), "anchor_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_id.groupBy("day").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_anchors"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
    )


def crawl_page_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawled page: first and last sighting, anchors and body anchors."""
    anchors = _anchors(spark, tables_dir).dropDuplicates(["anchor_id"])
    return anchors.groupBy("page").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_anchors"),
        F.count(F.when(F.col("container") == feed_ops.BODY_CONTAINER, F.lit(1))).alias("n_body"),
    )


# ---------------------------------------------------------------- graph and measures


def build_anchor_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's link graph as ``node_id, links`` (sorted, empty when dangling)."""
    return _graph(spark, tables_dir).adjacency()


def count_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes, edges and dangling nodes of the feed graph."""
    return count_graph_nodes(_graph(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree per node, flagging dead ends."""
    return graph_out_degrees(_graph(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct pages linking to each node."""
    return graph_in_degrees(_graph(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each out-degree."""
    return graph_out_degrees(_graph(spark, tables_dir)).groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead ends, whether each was crawled, and its in-degree."""
    g = _graph(spark, tables_dir)
    dead = graph_in_degrees(g).join(g.nodes.where(F.col("out_degree") == 0).select("node_id"), "node_id", "left_semi")
    crawled = g.pages.select("node_id", F.lit(True).alias("crawled"))
    return dead.join(crawled, "node_id", "left").select(
        "node_id", F.coalesce(F.col("crawled"), F.lit(False)).alias("is_crawled"), "in_degree"
    )


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages no other page links to, with their out-degree."""
    g = _graph(spark, tables_dir)
    linked = g.edges.select(F.col("dst").alias("node_id"))
    return (
        g.nodes.join(g.pages, "node_id", "left_semi")
        .join(linked, "node_id", "left_anti")
        .select("node_id", "out_degree")
    )


def top_in_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most linked-to nodes, ties to the greater name."""
    deg = graph_in_degrees(_graph(spark, tables_dir))
    return top_k(deg, 100, [F.col("in_degree").desc(), F.col("node_id").desc()]).select("node_id", "in_degree", "pos")


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pages linking to each other, written with ``a < b``."""
    e = _graph(spark, tables_dir).edges
    forward = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def link_target_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node names that are equal once case is folded."""
    nodes = _graph(spark, tables_dir).nodes.select("node_id")
    folded = nodes.select(casefold("node_id").alias("folded"), "node_id")
    return (
        folded.groupBy("folded")
        .agg(F.array_sort(F.collect_list("node_id")).alias("names"))
        .select("folded", "names", F.size("names").alias("n_names"))
        .where(F.col("n_names") >= 2)
    )


def export_edge_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as an edge table and a node table (with out-degrees); return the edges."""
    g = _graph(spark, tables_dir)
    out = out_dir or work_dir(spark, "edge-list")
    g.edges.write.mode("errorifexists").parquet(f"{out}/edges")
    g.nodes.write.mode("errorifexists").parquet(f"{out}/nodes")
    return spark.read.parquet(f"{out}/edges")


# ---------------------------------------------------------------- ranking


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node starts with rank 1/N."""
    return _first_ranks(_graph(spark, tables_dir)).select("node_id", "rank")


def _first_ranks(graph: Graph) -> DataFrame:
    # A one-row count: a bounded side, so the cross join is a broadcast.
    n = graph.nodes.agg(F.count(F.lit(1)).alias("n"))
    return graph.nodes.crossJoin(F.broadcast(n)).select(
        "node_id", "out_degree", (F.lit(1.0) / F.col("n")).alias("rank")
    )


def _first_step(spark: SparkSession, tables_dir: str) -> PowerIteration:
    return PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass each edge carries in the first step: ``1 / (N * out_degree(src))``."""
    graph = _graph(spark, tables_dir)
    return send_mass(graph.edges, _first_ranks(graph))


def sum_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound mass per node in the first step, 0.0 when nothing links to it."""
    it = _first_step(spark, tables_dir)
    return it.inbound_by_name(it.initial().ranks)


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank held by dead ends under the initial ranks: dangling count / N."""
    counts = count_graph_nodes(_graph(spark, tables_dir))
    return counts.select(
        F.when(F.col("n_nodes") > 0, F.col("n_dangling") / F.col("n_nodes")).otherwise(F.lit(0.0)).alias("dangling_mass")
    )


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one update from the initial ranks."""
    it = _first_step(spark, tables_dir)
    return ranks_of(it.run(1))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 10 fixed steps with teleport 0.15."""
    return ranks_of(PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA).run(DEFAULT_ITERATIONS))


def dangling_mass_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling mass used by each of the 10 steps."""
    state = PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA).run(DEFAULT_ITERATIONS)
    return trace_frame(spark, state)


def top_k_ranks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best nodes after 10 steps, ties to the greater name."""
    return best_ranks(pagerank(spark, tables_dir), k)


def rank_anchor_feed_top_k(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job fed by the anchor feed: writes ``TopKRanks`` and returns the 100 best."""
    top = best_ranks(pagerank(spark, tables_dir), DEFAULT_K)
    out = out_dir or work_dir(spark, "anchor-feed-ranks")
    write_top_ranks(top, out)
    return top


def write_top_ranks_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 best as ``(name,rank)`` lines in one file; returns ``pos, value`` as written."""
    top = best_ranks(pagerank(spark, tables_dir), DEFAULT_K)
    out = out_dir or work_dir(spark, "top-ranks-text")
    write_top_ranks(top, out)
    return read_top_ranks(spark, out)


def write_all_ranks_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every node's rank as ``(name,rank)`` lines in many files; returns the lines as written."""
    ranks = pagerank(spark, tables_dir)
    out = out_dir or work_dir(spark, "all-ranks-text")
    write_all_ranks(ranks, out)
    return spark.read.text(f"{out}/AllRanks")


def pagerank_alpha_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 for teleport 0.05, 0.15, 0.3 and 0.5; the graph is built once."""
    g = _graph(spark, tables_dir)
    parts = []
    for alpha in (0.05, 0.15, 0.3, 0.5):
        it = PowerIteration(g, alpha)
        state = it.run(DEFAULT_ITERATIONS)
        it.release()
        parts.append(best_ranks(ranks_of(state), 10).select(F.lit(alpha).alias("alpha"), "node_id", "rank", "pos"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes and total rank per power-of-ten band of rank."""
    ranks = pagerank(spark, tables_dir)
    return (
        ranks.select(F.floor(F.log10("rank")).cast("int").alias("band"), "rank")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("rank").alias("total_rank"))
    )


def incoming_rank_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the 10 best nodes, the 5 in-linking nodes that sent them most rank in the last step."""
    it = PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA)
    before_last = it.run(DEFAULT_ITERATIONS - 1)
    last = it.run(DEFAULT_ITERATIONS, before_last)
    best = best_ranks(ranks_of(last), 10)
    rows = it.contributions_to(before_last.ranks, best).select(
        F.col("dst").alias("target"), F.col("src").alias("source"), F.col("mass").alias("contribution")
    )
    order = rank_order("contribution", "source")
    return top_n_per_group(rows, "target", order, 5, pos="source_pos").select(
        "target", "source", "contribution", "source_pos"
    )


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps until the L1 change is below 1e-10 (at most 200), with the step count."""
    state = PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA).run_until_converged(1e-10, 200)
    return ranks_of(state).withColumn("iterations", F.lit(state.iteration).cast("int"))


def personalized_pagerank_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of a surfer who teleports only to the main hub, 20 steps; nodes with rank > 0."""
    it = PowerIteration(_graph(spark, tables_dir), DEFAULT_ALPHA, seed=HUB_PAGE)
    if not it.has_seed:
        return spark.createDataFrame([], "node_id STRING, rank DOUBLE")
    state = it.run(20)
    return ranks_of(state).where(F.col("rank") > 0)


def pagerank_on_edge_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Top 100 of the graph keeping each edge with probability 0.1 and every node.

    The coin of an edge is a hash of the edge and the seed, so the sample is
    the same every time the plan is evaluated (degrees, ranks, task retries).
    """
    import random

    seed = random.randrange(1 << 31) if seed is None else seed
    g = _graph(spark, tables_dir)
    coin = F.xxhash64("src", "dst", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    edges = g.edges.where(coin < F.lit(fraction))
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))
    nodes = g.nodes.select("node_id").join(degrees, F.col("node_id") == F.col("src"), "left").select(
        "node_id", F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree")
    )
    state = PowerIteration(Graph(nodes=nodes, edges=edges), DEFAULT_ALPHA).run(DEFAULT_ITERATIONS)
    return best_ranks(ranks_of(state), DEFAULT_K)


# ---------------------------------------------------------------- traversals


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components when link direction is ignored, named by their smallest node."""
    from linkrank.operators.components import weakly_connected_components as wcc

    return wcc(_graph(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of nodes that all reach each other, named by their smallest node."""
    from linkrank.operators.components import strongly_connected_components as scc

    return scc(_graph(spark, tables_dir))


def reachable_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link hops from the main hub page to every node it reaches."""
    from linkrank.operators.components import hops_from

    return hops_from(_graph(spark, tables_dir), HUB_PAGE)


# ---------------------------------------------------------------- approximate answers


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct link targets and linking pages, from mergeable sketches."""
    from linkrank.operators.approx import approx_distinct

    # An anchor delivered twice names nothing new, so repeats may stay.
    links = feed_ops.drop_self_links(feed_ops.resolve_link_targets(_anchors(spark, tables_dir), drop_repeats=False))
    return links.agg(
        approx_distinct("target").alias("n_targets"),
        approx_distinct("page").alias("n_pages"),
    )


def approx_daily_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct crawled pages per day of ``seen_at``."""
    from linkrank.operators.approx import approx_distinct

    anchors = _anchors(spark, tables_dir)
    return anchors.groupBy(utc_date("seen_at").alias("day")).agg(approx_distinct("page", 14).alias("n_pages"))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate in-degree quantiles 0.5, 0.9, 0.99 and 0.999 over all nodes."""
    qs = [0.5, 0.9, 0.99, 0.999]
    deg = graph_in_degrees(_graph(spark, tables_dir))
    values = deg.agg(F.percentile_approx("in_degree", qs, 20000).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("in_degree"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.in_degree").cast("long").alias("in_degree"))


def approx_top_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets taking at least 1% of body links, found in one pass with bounded memory."""
    from linkrank.operators.approx import heavy_hitters

    links = feed_ops.drop_self_links(feed_ops.resolve_link_targets(_anchors(spark, tables_dir)))
    return heavy_hitters(links, "target", share=0.01, error=0.0005)


def pagerank_monte_carlo(spark: SparkSession, tables_dir: str, walks_per_node: int = 16, seed: int | None = None) -> DataFrame:
    """Stationary ranks estimated by simulated random surfers."""
    import random

    from linkrank.operators.approx import monte_carlo_ranks

    seed = random.randrange(1 << 31) if seed is None else seed
    return monte_carlo_ranks(_graph(spark, tables_dir), DEFAULT_ALPHA, walks_per_node, seed)
