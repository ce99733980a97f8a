"""Approximate answers in one pass with bounded memory.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), mergeable
  across partitions and exact in their small-cardinality list mode;
* quantiles: Spark's Greenwald-Khanna based ``percentile_approx``;
* heavy hitters: Misra-Gries summaries (Misra and Gries, 1982), built per
  partition in Arrow batches and merged with a partial aggregation
  (Agarwal et al., *Mergeable Summaries*, 2012);
* ranks: Monte-Carlo random surfers (Avrachenkov et al., 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.rank import DEFAULT_ALPHA, checkpoint_table, loop_partitions, shuffle_width
from linkrank.session import checkpoint_dir


def approx_distinct(col, lg_config_k: int = 16):
    """Estimated number of distinct values (relative standard error about 1.04 / 2^(k/2))."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """``key, est_count``: a Misra-Gries summary of ``df[key]`` with at most ``counters`` entries per partition.

    Every estimate is at most the true count and at least the true count
    minus ``T / (counters + 1)``, where T is the number of rows; keys absent
    from the result occur at most ``T / (counters + 1)`` times. The row with a
    NULL key holds T, so one pass over the data gives both. Each partition
    keeps at most ``counters`` keys, so memory is bounded whatever the data.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counts = batch[key].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        keys, counts = [None, *summary.index], [total, *summary.values]
        yield pd.DataFrame({key: pd.Series(keys, dtype=object), "est_count": pd.Series(counts, dtype="int64")})

    partial = df.select(key).where(F.col(key).isNotNull()).mapInPandas(
        summarise, f"{key} string, est_count long"
    )
    return partial.groupBy(key).agg(F.sum("est_count").alias("est_count"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with counts under-estimated by at most ``error * T``.

    Keys below ``share - 2 * error`` are never returned; the cut is placed
    half-way, at ``share - error``, on the estimates.
    """
    checkpoint_dir(df.sparkSession)
    summary = misra_gries(df, key, int(1.0 / error)).checkpoint(eager=True)
    total = summary.where(F.col(key).isNull()).first()
    least = (share - error) * (total["est_count"] if total else 0)
    return summary.where(F.col(key).isNotNull() & (F.col("est_count") >= least))


def monte_carlo_ranks(graph: Graph, alpha: float = DEFAULT_ALPHA, walks_per_node: int = 16, seed: int = 1) -> DataFrame:
    """``node_id, rank``: the random-surfer ranks estimated from simulated walks.

    ``walks_per_node`` surfers start at every node. At each step a surfer on a
    page with links stops with probability ``alpha`` and otherwise follows a
    uniformly chosen link; on a dead end it always stops, since from there
    the model jumps to a uniform node, which is where walks start. The share
    of all visits that land on a node estimates its stationary rank
    (renewal-reward), so the estimates sum to 1. All surfers move together:
    each step is one join of the live surfers with the numbered edge table
    (one checkpoint job, which also counts the surfers still walking), and the
    visit counts are summed with a partial aggregation at the end.
    """
    spark = graph.nodes.sparkSession
    walks = graph.nodes.count() * walks_per_node
    with shuffle_width(spark, loop_partitions(spark, max(graph.edges.count(), walks))):
        return _monte_carlo_ranks(graph, alpha, walks_per_node, seed)


def _monte_carlo_ranks(graph: Graph, alpha: float, walks_per_node: int, seed: int) -> DataFrame:
    spark = graph.nodes.sparkSession
    checkpoint_dir(spark)
    nodes = graph.nodes.select("node_id", "out_degree")
    # Number the links of each page 0..deg-1 so that a uniform pick is an
    # equi-join, and carry the target's own out-degree for the next pick.
    numbered = number_links(graph.edges)
    numbered = numbered.join(nodes, numbered.dst == nodes.node_id).select(
        "src", "idx", "dst", F.col("out_degree").alias("dst_degree")
    )
    numbered = checkpoint_table(numbered.repartition("src", "idx"))
    surfers = nodes.select(
        F.col("node_id").alias("at"),
        F.col("out_degree").alias("degree"),
        F.explode(F.sequence(F.lit(1), F.lit(walks_per_node))).alias("walk"),
    ).withColumn("walker", F.xxhash64("at", "walk", F.lit(seed)))
    surfers = checkpoint_table(surfers.select("walker", "at", "degree"))
    # Each step's surfer positions are kept (checkpointed) and counted once at the end.
    positions = [surfers]
    alive = surfers.count()
    step = 0
    while alive:
        step += 1
        u1 = _uniform("walker", seed, step, 1)
        u2 = _uniform("walker", seed, step, 2)
        moving = surfers.where((F.col("degree") > 0) & (u1 >= F.lit(alpha))).select(
            "walker", "at", F.floor(u2 * F.col("degree")).cast("int").alias("pick")
        )
        moved = moving.join(numbered, (moving.at == numbered.src) & (moving.pick == numbered.idx)).select(
            "walker", F.col("dst").alias("at"), F.col("dst_degree").alias("degree")
        )
        counted = Observation(f"surfers-{seed}-{step}")
        surfers = checkpoint_table(moved.observe(counted, F.count(F.lit(1)).alias("n")))
        alive = counted.get["n"]
        positions.append(surfers)
    all_positions = positions[0].select("at")
    for p in positions[1:]:
        all_positions = all_positions.unionByName(p.select("at"))
    visits = all_positions.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    total = visits.agg(F.sum("n").alias("t"))
    counted = nodes.join(visits, nodes.node_id == visits.at, "left").select(
        "node_id", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    # One-row total: a bounded side, so the cross join is a broadcast.
    return counted.crossJoin(F.broadcast(total)).select("node_id", (F.col("n") / F.col("t")).alias("rank"))


def number_links(edges: DataFrame, buckets: int = 64) -> DataFrame:
    """``src, dst, idx``: the links of each page numbered 0..deg-1.

    A page's links are first spread over ``buckets`` hash buckets of the
    target; each bucket is numbered on its own and shifted by the sizes of the
    page's earlier buckets, so a page with an enormous number of links is
    numbered by many tasks, and the offset window sees at most ``buckets``
    rows per page.
    """
    spread = edges.select("src", "dst", (F.abs(F.xxhash64("dst")) % buckets).alias("bucket"))
    sizes = spread.groupBy("src", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("src").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("src", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("src", "bucket").orderBy("dst")) - 1
    return spread.withColumn("within", within).join(offsets, ["src", "bucket"]).select(
        "src", "dst", (F.col("offset") + F.col("within")).cast("long").alias("idx")
    )


def _uniform(col: str, seed: int, step: int, draw: int):
    """A uniform number in [0, 1) from a hash, the same on every evaluation of the plan."""
    h = F.xxhash64(F.col(col), F.lit(seed), F.lit(step), F.lit(draw)).bitwiseAND(F.lit((1 << 53) - 1))
    return h / F.lit(float(1 << 53))
