"""The recurring release job: rank a new dump, write its results, and say what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import DEFAULT_ALPHA, DEFAULT_ITERATIONS, DEFAULT_K, PowerIteration, check_parameters, ranks_of, top_k_ranks
from linkrank.plans.dump import dump_graph, parse_records, run_report
from linkrank.plans.history import first_lines, parse_rank_lines
from linkrank.session import work_dir
from linkrank.sinks.text import refuse_existing_folder, write_top_ranks
from linkrank.sources.tables import read_table


def latest_list(runs: DataFrame) -> DataFrame:
    """``node_id, old_pos, old_rank`` of the run with the greatest id; ``runs`` holds ``run_id, line_no, value``."""
    latest = runs.agg(F.max("run_id").alias("run_id"))
    lines = parse_rank_lines(runs.join(F.broadcast(latest), "run_id")).where(F.col("node_id").isNotNull())
    return first_lines(lines).select("node_id", F.col("line_no").alias("old_pos"), F.col("rank").alias("old_rank"))


def list_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each page of a new list (``node_id, rank, pos``) or an old one, with both places and what became of it."""
    new = new.select("node_id", F.col("pos").alias("new_pos"), F.col("rank").alias("new_rank"))
    change = (
        F.when(F.col("old_pos").isNull(), "entered")
        .when(F.col("new_pos").isNull(), "left")
        .when(F.col("new_pos") < F.col("old_pos"), "up")
        .when(F.col("new_pos") > F.col("old_pos"), "down")
        .otherwise("same")
    )
    both = new.join(old, "node_id", "full")
    return both.select("node_id", "new_pos", "old_pos", "new_rank", "old_rank", change.alias("change"))


def release(
    lines: DataFrame,
    earlier_runs: DataFrame,
    out: str,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Rank a dump into the new folder ``out`` and compare its best pages with the latest of ``earlier_runs``.

    An existing ``out`` is refused before anything is read. It receives
    ``TopKRanks`` (one file of ``(name,rank)`` lines, best first), ``RunReport``
    (node count and dangling mass of each step) and ``Changes``, which is returned.
    """
    spark = lines.sparkSession
    check_parameters(alpha, iterations, k)
    refuse_existing_folder(spark, out)
    state = PowerIteration(dump_graph(parse_records(lines)), alpha).run(iterations)
    top = top_k_ranks(ranks_of(state), k)
    write_top_ranks(top, out)
    run_report(spark, state).write.parquet(f"{out}/RunReport")
    list_changes(top, latest_list(earlier_runs)).write.parquet(f"{out}/Changes")
    return spark.read.parquet(f"{out}/Changes")


def release_dump_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The release job on the dump and the runs before it."""
    lines, runs = (read_table(spark, tables_dir, name) for name in ("dump_lines", "rank_runs"))
    return release(lines, runs, out_dir or work_dir(spark, "release"))
