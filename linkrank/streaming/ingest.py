"""Streaming ingest of page-dump text files landing in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.records import filter_page_names, split_page_records
from linkrank.sinks.epochs import EpochTable
from linkrank.streaming.sources import run_available

RECORD_SCHEMA = "dump_file STRING, line_no BIGINT, node_id STRING, error STRING"


def file_name(path: str) -> Column:
    """The plain name of a file from its encoded path; only ``%`` escapes are decoded, so ``+`` stays."""
    return F.url_decode(F.regexp_replace(F.regexp_extract(path, r"([^/]*)\z", 1), r"\+", "%2B"))


def number_lines(records: DataFrame) -> DataFrame:
    """Adds ``line_no``, the 1-based position in ``dump_file``, to records read in splits.

    ``split_start`` is where the record's split begins in the file, and ``row``
    grows by one along a split. Only one count per split is gathered, so a large
    file is read by many tasks. ``records`` is read twice and should be persisted.
    """
    key = ["dump_file", "split_start"]
    splits = records.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first_row"))
    before = Window.partitionBy("dump_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*key, "first_row", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"))
    line_no = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return records.join(starts, key).withColumn("line_no", line_no.cast("long"))


def ingest_dump_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Watch ``landing_dir`` for dump text files and split each new file into records.

    Every file is processed exactly once (the file source's log in the
    checkpoint remembers which were seen). Records go to ``out_dir/accepted``
    and, with their reason, to ``out_dir/rejected``; each micro-batch commits
    both tables together as one epoch. Large files are read in splits.
    """
    files = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"), "value"
        )
    )
    accepted = EpochTable(spark, f"{out_dir}/accepted", RECORD_SCHEMA)
    rejected = EpochTable(spark, f"{out_dir}/rejected", RECORD_SCHEMA)

    def route(batch: DataFrame, epoch: int) -> None:
        lines = batch.withColumn("row", F.monotonically_increasing_id())
        named = filter_page_names(split_page_records(lines)).select(
            file_name("path").alias("dump_file"), "split_start", "row", "node_id", "error"
        ).persist()
        records = number_lines(named).select("dump_file", "line_no", "node_id", "error")
        accepted.write(records.where(F.col("error").isNull()), epoch)
        rejected.write(records.where(F.col("error").isNotNull()), epoch)
        named.unpersist()

    run_available(files.writeStream.foreachBatch(route), checkpoint)
    return accepted.read(), rejected.read()
