"""Jobs over the text output of earlier ranking runs (table ``rank_runs``:
``run_id, line_no, value`` with ``value`` a ``(name,rank)`` line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import parse_rank_line
from linkrank.sources.tables import read_table


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """``run_id, line_no, node_id, rank``; both NULL for a line that does not parse."""
    name, rank = parse_rank_line("value")
    return lines.select("run_id", "line_no", name.alias("node_id"), rank.alias("rank"))


def parse_rank_output_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier runs' output lines read back into names and numeric ranks."""
    return parse_rank_lines(read_table(spark, tables_dir, "rank_runs"))


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rank_output_lines(spark, tables_dir).where(F.col("node_id").isNotNull())


def first_lines(listed: DataFrame) -> DataFrame:
    """``run_id, node_id, rank, line_no``: a name listed twice in one run counts at its first line."""
    return listed.groupBy("run_id", "node_id").agg(F.min_by("rank", "line_no").alias("rank"), F.min("line_no").alias("line_no"))


def relative_difference(a: str, b: str):
    """``|a - b|`` as a share of the larger size of both; 0 where both are 0."""
    largest = F.greatest(F.abs(a), F.abs(b))
    return F.when(largest == 0, F.lit(0.0)).otherwise(F.abs(F.col(a) - F.col(b)) / largest)


def compare_rank_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of runs sharing a page: shared pages, same order, largest relative difference.

    A run lists at most k pages, so each pair holds at most k common pages and
    the order check runs on windows of at most k rows.
    """
    first = first_lines(_listed(spark, tables_dir))
    a = first.select(F.col("run_id").alias("run_a"), "node_id", F.col("line_no").alias("line_a"), F.col("rank").alias("ra"))
    b = first.select(F.col("run_id").alias("run_b"), "node_id", F.col("line_no").alias("line_b"), F.col("rank").alias("rb"))
    common = a.join(b, "node_id").where(F.col("run_a") < F.col("run_b"))
    by_a = Window.partitionBy("run_a", "run_b").orderBy("line_a")
    ordered = common.withColumn("prev_b", F.lag("line_b").over(by_a))
    return ordered.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        (F.count(F.when(F.col("prev_b") > F.col("line_b"), F.lit(1))) == 0).alias("same_order"),
        F.max(relative_difference("ra", "rb")).alias("max_rel_diff"),
    )


def rank_run_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed page: in how many runs it appears and how its rank and line vary."""
    return _listed(spark, tables_dir).groupBy("node_id").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.min("line_no").alias("best_line"),
        F.max("line_no").alias("worst_line"),
    )


def compare_with_previous(lines: DataFrame) -> DataFrame:
    """Each run against the one before it, by run id; ``lines`` holds ``run_id, line_no, node_id, rank``.

    Every line meets the next run's lines once, so the work grows with the lines
    and not with the pairs of runs. Only run ids are put in order as a whole.
    """
    first = first_lines(lines.where(F.col("node_id").isNotNull()))
    runs = first.select("run_id").distinct().withColumn("prev_run_id", F.lag("run_id").over(Window.orderBy("run_id")))
    runs = runs.where(F.col("prev_run_id").isNotNull())
    new = first.join(runs, "run_id").select("run_id", "node_id", F.col("rank").alias("new"), F.col("line_no").alias("new_line"))
    old = first.withColumnRenamed("run_id", "prev_run_id").join(runs, "prev_run_id")
    old = old.select("run_id", "node_id", F.col("rank").alias("old"), F.col("line_no").alias("old_line"))
    both = new.join(old, ["run_id", "node_id"], "full")
    # Only lines of common names are compared with the one before them.
    common = F.col("new_line").isNotNull() & F.col("old_line").isNotNull()
    in_order = Window.partitionBy("run_id", common).orderBy("new_line")
    both = both.withColumn("swapped", common & (F.lag("old_line").over(in_order) > F.col("old_line")))
    n_common = F.count(F.when(common, F.lit(1)))
    counted = both.groupBy("run_id").agg(
        n_common.alias("n_common"),
        F.count(F.when(F.col("old_line").isNull(), F.lit(1))).alias("n_entered"),
        F.count(F.when(F.col("new_line").isNull(), F.lit(1))).alias("n_left"),
        F.when(n_common > 0, ~F.coalesce(F.bool_or("swapped"), F.lit(False))).alias("same_order"),
        F.max(F.when(common, relative_difference("new", "old"))).alias("max_rel_diff"),
    )
    return runs.join(counted, "run_id")


def compare_rank_run_with_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from each earlier ranking run to the next: pages that came and went, order, and the largest change."""
    return compare_with_previous(parse_rank_output_lines(spark, tables_dir))
