"""Ranking that survives a stop: every completed step is stored durably.

Layout of the state folder (any Hadoop file system: HDFS, S3, local):

* ``graph/`` - the adjacency table, written once; a later run reuses it;
* ``ranks/step=NNNNN-<run>/`` - the rank table after step NNNNN.

A folder counts only once Spark's committer has written its ``_SUCCESS``
marker, so a write interrupted half-way is ignored. A restart loads the
highest committed step and goes on from there; no step is applied twice.
Each attempt writes into a fresh folder, so nothing is ever overwritten or
deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import graph_from_adjacency
from linkrank.sinks.epochs import is_committed, list_dirs
from linkrank.operators.rank import DEFAULT_ALPHA, DEFAULT_ITERATIONS, PowerIteration, RankState, check_parameters

_STEP_DIR = re.compile(r"^step=(\d+)-[0-9a-f]+$")


def _committed_steps(spark: SparkSession, ranks_dir: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for name in sorted(list_dirs(spark, ranks_dir)):
        m = _STEP_DIR.match(name)
        if m and is_committed(spark, f"{ranks_dir}/{name}"):
            found.setdefault(int(m.group(1)), f"{ranks_dir}/{name}")
    return found


def _stored_graph(spark: SparkSession, build_adjacency: Callable[[], DataFrame], state_dir: str) -> DataFrame:
    for name in sorted(list_dirs(spark, f"{state_dir}/graph")):
        path = f"{state_dir}/graph/{name}"
        if is_committed(spark, path):
            return spark.read.parquet(path)
    path = f"{state_dir}/graph/run-{uuid.uuid4().hex[:12]}"
    build_adjacency().write.parquet(path)
    return spark.read.parquet(path)


def resumable_ranks(
    spark: SparkSession,
    build_adjacency: Callable[[], DataFrame],
    state_dir: str,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame:
    """``node_id, rank`` after ``iterations`` steps, continuing a stopped run in ``state_dir``.

    ``stop_after`` ends this run after that many completed steps, as a stop
    between steps would; calling again with the same arguments finishes it.
    """
    check_parameters(alpha, iterations, 0)
    state_dir = state_dir.rstrip("/")
    ranks_dir = f"{state_dir}/ranks"
    adjacency = _stored_graph(spark, build_adjacency, state_dir)
    it = PowerIteration(graph_from_adjacency(adjacency), alpha)
    steps = _committed_steps(spark, ranks_dir)
    state = it.initial()
    usable = [s for s in steps if s <= iterations]
    if usable:
        done = max(usable)
        stored = spark.read.parquet(steps[done])
        ranks = it.nodes.join(stored, "node_id").select("key", "node_id", "out_degree", "rank")
        state = RankState(ranks=ranks, iteration=done, n_nodes=it.n_nodes, dangling_mass=it.dangling(ranks))
    if it.n_nodes == 0:
        return state.ranks.select("node_id", "rank")
    while state.iteration < iterations and (stop_after is None or state.iteration < stop_after):
        state = it.step(state)
        path = f"{ranks_dir}/step={state.iteration:05d}-{uuid.uuid4().hex[:12]}"
        state.ranks.select("node_id", "rank").write.parquet(path)
    final = _committed_steps(spark, ranks_dir).get(state.iteration)
    if final is None:
        return state.ranks.select("node_id", "rank")
    return spark.read.parquet(final).select("node_id", F.col("rank"))
