"""Streaming sources and the run helper used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkrank.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    New files landing under that path are picked up by later micro-batches.
    The schema comes from the existing data, never inferred per batch.
    """
    schema = read_table(spark, tables_dir, name).schema
    path = table_path(tables_dir, name)
    # A glob on the last character lets the stream source watch a single file
    # as well as a folder of part files.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def for_each_epoch(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler; the batch is persisted while the handler reads it several times."""

    def run(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            handler(batch, epoch)
        finally:
            batch.unpersist()

    return run
