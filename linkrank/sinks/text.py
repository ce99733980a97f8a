"""Text sinks for ranks: ``(name,rank)`` lines, the job's output format.

Lines carry no quoting; names may hold commas and parentheses, so readers
split at the *last* comma. Ranks are written as Java writes a double
(``9.833146326769832E-4``), which is what Spark's string cast produces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.links import rank_text
from linkrank.sinks.epochs import hadoop_fs

TOP_K_FOLDER = "TopKRanks"
ALL_RANKS_FOLDER = "AllRanks"


def refuse_existing(spark: SparkSession, out: str) -> None:
    """Raises FileExistsError when ``out`` already holds ranks, on any file system that Spark reads."""
    for folder in (TOP_K_FOLDER, ALL_RANKS_FOLDER):
        path = f"{out.rstrip('/')}/{folder}"
        try:
            spark.read.text(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(path)


def refuse_existing_folder(spark: SparkSession, out: str) -> None:
    """Raises FileExistsError when there is anything at ``out``."""
    fs, path = hadoop_fs(spark, out)
    if fs.exists(path):
        raise FileExistsError(out)


def write_top_ranks(top: DataFrame, out: str, mode: str = "errorifexists") -> str:
    """Write ``out/TopKRanks`` as exactly one part file of lines, best first.

    ``top`` holds ``node_id, rank, pos`` for at most k rows, so gathering it
    into one partition is bounded by k. An existing folder is an error unless
    ``mode`` says to replace it.
    """
    path = f"{out.rstrip('/')}/{TOP_K_FOLDER}"
    (
        top.repartition(1)
        .sortWithinPartitions("pos")
        .select(rank_text("node_id", "rank").alias("value"))
        .write.mode(mode)
        .text(path)
    )
    return path


def write_all_ranks(ranks: DataFrame, out: str, mode: str = "errorifexists") -> str:
    """Write ``out/AllRanks``: one line per node, unordered, one file per partition."""
    path = f"{out.rstrip('/')}/{ALL_RANKS_FOLDER}"
    ranks.select(rank_text("node_id", "rank").alias("value")).write.mode(mode).text(path)
    return path


def read_top_ranks(spark: SparkSession, out: str) -> DataFrame:
    """Read a ``TopKRanks`` folder back as ``pos, value`` in file order."""
    lines = spark.read.text(f"{out.rstrip('/')}/{TOP_K_FOLDER}")
    # One small file of k lines: its single partition keeps file order.
    ordered = lines.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    return ordered.select(F.row_number().over(Window.orderBy("_i")).alias("pos"), "value")
