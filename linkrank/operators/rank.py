"""Random-surfer ranking (PageRank with dangling-mass redistribution).

With node set V, N = |V|, teleport probability ``alpha`` and out-degree ``deg``:

    r0(v) = 1 / N
    d_i   = sum of r_(i-1)(u) over dangling u (deg(u) = 0)
    m_i(v) = sum of r_(i-1)(u) / deg(u) over edges u -> v
    r_i(v) = alpha / N + (1 - alpha) * (d_i / N + m_i(v))

Execution plan of one step, for a graph of any size:

* the edge table is hash-partitioned by ``src`` once and persisted; the rank
  table is hash-partitioned by ``node_id`` with the same partition count, so
  joining them needs no exchange;
* contributions ``rank / deg`` are summed per ``dst`` with a partial
  aggregation, so a hub receiving millions of links is pre-summed on every
  map task: this is the step's only shuffle;
* the sums join back to the rank table on the same partitioning, and the new
  rank table is checkpointed to the session's reliable checkpoint folder,
  which cuts the lineage and survives executor loss;
* only two scalars reach the driver per step: the dangling mass and, when a
  convergence test is asked for, the L1 change.
"""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.session import checkpoint_dir

DEFAULT_ALPHA = 0.15
DEFAULT_ITERATIONS = 10
DEFAULT_K = 100

# Edges per partition of the rank loop, once there are enough to occupy every core.
EDGES_PER_PARTITION = 1_000_000


def check_parameters(alpha: float = DEFAULT_ALPHA, iterations: int = DEFAULT_ITERATIONS, k: int = DEFAULT_K) -> None:
    """Refuse out-of-range parameters before any data is read."""
    if not (0.0 <= float(alpha) <= 1.0):
        raise ValueError(f"alpha must lie in [0, 1], got {alpha}")
    if int(iterations) != iterations or iterations < 0:
        raise ValueError(f"iterations must be a non-negative integer, got {iterations}")
    if int(k) != k or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k}")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _static_plan(spark, partitions: int | None = None):
    """Plan one job without adaptive execution and without broadcasts.

    A checkpoint written by an adaptive plan forgets its hash partitioning; a
    static plan keeps it, so the next step joins the rank table with the edge
    table, and with the inbound sums, without shuffling it again. Both sides
    of those joins are already partitioned alike, so a broadcast would only
    add a job per step. ``partitions`` sets the shuffle width of the job.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def loop_partitions(spark, n_rows: int) -> int:
    """Shuffle width for an iterative job over ``n_rows`` edges: a partition per
    core, or one per million rows when that is more."""
    return max(2, spark.sparkContext.defaultParallelism, math.ceil(n_rows / EDGES_PER_PARTITION))


@contextmanager
def shuffle_width(spark, partitions: int):
    """Run the jobs of a block with ``partitions`` shuffle partitions."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_table(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, keeping its hash partitioning."""
    with _static_plan(df.sparkSession, partitions):
        return df.checkpoint(eager=True)


def rank_contributions(edges: DataFrame, ranks: DataFrame, key: str = "node_id") -> DataFrame:
    """``src, dst, mass``: the mass each edge carries, ``rank(src) / out_degree(src)``.

    ``ranks`` holds ``key, out_degree, rank``; dead ends have no edges and send nothing.
    """
    r = ranks.select(F.col(key).alias("_key"), "out_degree", "rank")
    joined = edges.join(r, edges.src == r._key)
    return joined.select("src", "dst", (F.col("rank") / F.col("out_degree")).alias("mass"))


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``dst, m``: inbound mass per node, summed with a map-side partial sum."""
    return contributions.groupBy("dst").agg(F.sum("mass").alias("m"))


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: the rank held by nodes without links (0.0 when none dangles)."""
    held = F.sum(F.when(F.col("out_degree") == 0, F.col("rank")))
    return ranks.agg(F.coalesce(held, F.lit(0.0)).alias("dangling_mass"))


def rank_update(
    ranks: DataFrame,
    sums: DataFrame,
    alpha: float,
    n_nodes: int,
    dangling: float,
    seed: str | None = None,
    track_change: bool = False,
    key: str = "node_id",
) -> DataFrame:
    """One rank step: ``key, node_id, out_degree, rank`` from the previous ranks and the inbound sums.

    Uniform model: ``alpha/N + (1 - alpha) * (d/N + m)``. With a ``seed`` the
    teleport and the dangling mass go to the seed alone:
    ``(1 - alpha) * m + (alpha + (1 - alpha) * d) * [v = seed]``.
    """
    a, n, d = float(alpha), n_nodes, dangling
    m = F.coalesce(F.col("m"), F.lit(0.0))
    if seed is None:
        new = F.lit(a / n) + F.lit(1.0 - a) * (F.lit(d / n) + m)
    else:
        to_seed = F.when(F.col("node_id") == F.lit(seed), F.lit(a + (1.0 - a) * d)).otherwise(F.lit(0.0))
        new = F.lit(1.0 - a) * m + to_seed
    names = [key] if key == "node_id" else [key, "node_id"]
    cols = [F.col(c) for c in names] + [F.col("out_degree"), new.alias("rank")]
    if track_change:
        cols.append(F.col("rank").alias("prev_rank"))
    return ranks.join(sums, ranks[key] == sums.dst, "left").select(*cols)


@dataclass
class RankState:
    """The rank table after ``iteration`` steps: ``node_id, out_degree, rank``."""

    ranks: DataFrame
    iteration: int
    n_nodes: int
    dangling_mass: float  # mass of dangling nodes under these ranks, used by the next step
    change: float | None = None  # L1 distance to the previous ranks
    trace: list[float] = field(default_factory=list)  # dangling mass used by each step so far


class PowerIteration:
    """Runs rank updates on one graph; the graph is prepared once and reused.

    ``seed`` switches to a personalised model: the surfer starts at, teleports
    to and leaves dead ends for the seed node only, so
    ``r_i(v) = (1 - alpha) * m_i(v) + (alpha + (1 - alpha) * d_i) * [v = seed]``.
    ``name_keys`` keys the loop by node names instead of their hashes.
    """

    def __init__(self, graph: Graph, alpha: float = DEFAULT_ALPHA, seed: str | None = None, name_keys: bool = False):
        check_parameters(alpha, 0, 0)
        self.alpha = float(alpha)
        self.seed = seed
        spark = graph.nodes.sparkSession
        checkpoint_dir(spark)
        self.partitions = loop_partitions(spark, graph.edges.count())
        # The loop is keyed by a 64-bit hash of the name: its shuffles then carry
        # longs instead of names. The hash is used only after checking, once and
        # exactly, that no two nodes share it; otherwise the names are the keys.
        self.hashed_keys = False
        if not name_keys:
            self.nodes = self._keyed_nodes(graph, F.xxhash64("node_id"))
            collisions = self.nodes.groupBy("key").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
            self.hashed_keys = collisions.limit(1).count() == 0
        if self.hashed_keys:
            edges = graph.edges.select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
        else:
            self.nodes = self._keyed_nodes(graph, F.col("node_id"))
            edges = graph.edges.select("src", "dst")
        self.edges = (
            edges.repartition(self.partitions, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._stats0 = self.nodes.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("out_degree") == 0, F.lit(1))).alias("n_dangling"),
            F.count(F.when(F.col("node_id") == F.lit(seed), F.lit(1))).alias("has_seed"),
        ).first()
        self.n_nodes = int(self._stats0["n"])
        self.has_seed = bool(self._stats0["has_seed"])

    def _keyed_nodes(self, graph: Graph, key) -> DataFrame:
        """``key, node_id, out_degree``, hash-partitioned by key and checkpointed."""
        nodes = graph.nodes.select(key.alias("key"), "node_id", "out_degree")
        return checkpoint_table(nodes.repartition(self.partitions, "key").sortWithinPartitions("key"), self.partitions)

    def initial(self) -> RankState:
        """r0: 1/N everywhere, or all mass on the seed."""
        n = self.n_nodes
        if self.seed is None:
            rank = F.lit(1.0 / n) if n else F.lit(0.0)
            dangling = (self._stats0["n_dangling"] / n) if n else 0.0
        else:
            rank = F.when(F.col("node_id") == F.lit(self.seed), F.lit(1.0)).otherwise(F.lit(0.0))
            dangling = None
        ranks = self.nodes.select("key", "node_id", "out_degree", rank.alias("rank"))
        if dangling is None:
            dangling = self.dangling(ranks)
        return RankState(ranks=ranks, iteration=0, n_nodes=n, dangling_mass=float(dangling))

    @staticmethod
    def dangling(ranks: DataFrame) -> float:
        return float(dangling_mass(ranks).first()[0])

    def contributions_to(self, ranks: DataFrame, targets: DataFrame) -> DataFrame:
        """``src, dst, mass`` by node name for the edges into ``targets.node_id``, a few nodes only.

        Each edge carries ``rank(src) / out_degree(src)``. Edges to other nodes go first.
        """
        found = self.nodes.join(F.broadcast(targets.select("node_id")), "node_id")
        names = found.select(F.col("key").alias("dst"), F.col("node_id").alias("dst_name"))
        edges = self.edges.join(F.broadcast(names), "dst")
        r = ranks.select("key", F.col("node_id").alias("src_name"), "out_degree", "rank")
        return edges.join(r, edges.src == r.key).select(
            F.col("src_name").alias("src"),
            F.col("dst_name").alias("dst"),
            (F.col("rank") / F.col("out_degree")).alias("mass"),
        )

    def inbound(self, ranks: DataFrame) -> DataFrame:
        """``dst, m``: summed inbound mass per node key that has in-links."""
        return sum_contributions(rank_contributions(self.edges, ranks, key="key"))

    def inbound_by_name(self, ranks: DataFrame) -> DataFrame:
        """``node_id, mass`` for every node: inbound mass, 0.0 without in-links."""
        sums = self.inbound(ranks)
        return self.nodes.join(sums, self.nodes.key == sums.dst, "left").select(
            "node_id", F.coalesce(F.col("m"), F.lit(0.0)).alias("mass")
        )

    def update(self, state: RankState, track_change: bool = False) -> DataFrame:
        """The next rank table as a lazy plan (not yet materialised)."""
        return rank_update(
            state.ranks,
            self.inbound(state.ranks),
            self.alpha,
            self.n_nodes,
            state.dangling_mass,
            self.seed,
            track_change,
            key="key",
        )

    def step(self, state: RankState, track_change: bool = False) -> RankState:
        """Apply one update, checkpoint the result and measure it.

        The dangling mass (and the L1 change) are observed metrics of the
        checkpoint job itself, so measuring costs no second pass.
        """
        aggs = [F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("d")]
        if track_change:
            aggs.append(F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("change"))
        stats = Observation(f"rank-step-{uuid.uuid4().hex}")
        nxt = checkpoint_table(self.update(state, track_change).observe(stats, *aggs), self.partitions)
        row = stats.get
        ranks = nxt.drop("prev_rank") if track_change else nxt
        return RankState(
            ranks=ranks,
            iteration=state.iteration + 1,
            n_nodes=state.n_nodes,
            dangling_mass=float(row["d"]) if row["d"] is not None else 0.0,
            change=float(row["change"]) if track_change and row["change"] is not None else None,
            trace=state.trace + [state.dangling_mass],
        )

    def run(self, iterations: int = DEFAULT_ITERATIONS, state: RankState | None = None, on_step=None) -> RankState:
        """Run steps until ``iterations`` have been applied; ``on_step(state)`` sees each result."""
        check_parameters(self.alpha, iterations, 0)
        state = state or self.initial()
        if self.n_nodes == 0:
            return state
        while state.iteration < iterations:
            state = self.step(state)
            if on_step is not None:
                on_step(state)
        return state

    def run_until_converged(self, tolerance: float = 1e-10, max_iterations: int = 200) -> RankState:
        """Run until the L1 change of one step is below ``tolerance``, or ``max_iterations`` steps."""
        state = self.initial()
        if self.n_nodes == 0:
            return state
        while state.iteration < max_iterations:
            state = self.step(state, track_change=True)
            if state.change is not None and state.change < tolerance:
                break
        return state

    def release(self) -> None:
        self.edges.unpersist()


def pagerank(graph: Graph, alpha: float = DEFAULT_ALPHA, iterations: int = DEFAULT_ITERATIONS) -> RankState:
    """Ranks after a fixed number of steps, with the dangling-mass trace."""
    check_parameters(alpha, iterations, 0)
    return PowerIteration(graph, alpha).run(iterations)


def ranks_of(state: RankState) -> DataFrame:
    """``node_id, rank``."""
    return state.ranks.select("node_id", "rank")


def trace_frame(spark, state: RankState) -> DataFrame:
    """``iteration, dangling_mass``: the dangling mass each step used, numbered from 1."""
    rows = [(i + 1, float(d)) for i, d in enumerate(state.trace)]
    return spark.createDataFrame(rows, "iteration INT, dangling_mass DOUBLE")


def significant(value: str):
    """A rank to 12 significant digits: summation noise is gone, ranks of any size stay apart."""
    return F.when(F.col(value).isNotNull(), F.format_string("%.11e", F.col(value)).cast("double"))


def significant_change(before: str, after: str):
    """The size of a rank change, to 12 significant digits of the larger of both ranks."""
    largest = F.greatest(F.abs(F.col(before)), F.abs(F.col(after)))
    digits = F.lit(11) - F.floor(F.log10(largest))
    change = F.round(F.abs(F.col(after) - F.col(before)) * F.pow(F.lit(10.0), digits)) / F.pow(F.lit(10.0), digits)
    return F.when(largest > 0, F.format_string("%.11e", change).cast("double")).otherwise(F.lit(0.0))


def rank_order(rank: str = "rank", node: str = "node_id"):
    """Best first: rank descending, then the greater name first."""
    return [significant(rank).desc(), F.col(node).desc()]


def top_k(df: DataFrame, k: int, order, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no full sort or single-task shuffle of
    the input happens; the window numbering runs over the ``k`` survivors only.
    """
    check_parameters(0.0, 0, k)
    best = df.orderBy(*order).limit(int(k))
    return best.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def top_k_ranks(ranks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``node_id, rank, pos`` of the ``k`` best nodes, ties to the greater name."""
    return top_k(ranks.select("node_id", "rank"), k, rank_order()).select("node_id", "rank", "pos")


def top_n_per_group(df: DataFrame, group: str, order, n: int, pos: str = "pos", salt_buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Two rounds keep a hot group off a single task: the group is first split
    into ``salt_buckets`` sub-groups by a hash of the row, each keeping its own
    best ``n``; the final ranking sees at most ``n * salt_buckets`` rows per group.
    """
    salt = F.abs(F.xxhash64(*[c for c in df.columns])) % salt_buckets
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn("_p", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    kept = first.where(F.col("_p") <= n).drop("_p", "_salt")
    return kept.withColumn(pos, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(
        F.col(pos) <= n
    )
