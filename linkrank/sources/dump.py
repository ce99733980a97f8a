"""Page-dump text source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_page_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of them into one row per line (``value``).

    Plain and compressed files (``.bz2``, ``.gz``, ...) are decoded by their
    extension; bzip2 files are splittable, so a large dump file is still read
    by many tasks. Lines end at ``\\n`` only, so a carriage return inside a
    page stays in its value, and empty lines are kept as empty strings.
    """
    return spark.read.option("lineSep", "\n").text(path)
