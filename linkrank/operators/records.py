"""Dump records: split ``name:html`` lines, check names, quarantine rejects.

A record keeps its ``error`` column instead of being dropped, so every later
step can tell why a line was not used; :func:`split_rejects` finally separates
the usable records from the quarantined ones. The first reason wins, in the
order ``no_separator``, ``bad_name``, ``malformed_xml``, ``bad_escape``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import BAD_NAME, NO_SEPARATOR, is_valid_name


def split_page_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split each line at its first colon into ``node_id`` and ``html``.

    Both parts are kept exactly; later colons stay in the HTML. A line without
    a colon gets NULL parts and ``error = 'no_separator'``. Other columns of
    ``lines`` (such as file name and line number) are carried along.
    """
    v = F.col(value)
    pos = F.instr(v, ":")
    keep = [c for c in lines.columns if c != value]
    return lines.select(
        *keep,
        F.when(pos > 0, v.substr(F.lit(1), pos - 1)).alias("node_id"),
        F.when(pos > 0, v.substr(pos + 1, F.length(v))).alias("html"),
        F.when(pos == 0, F.lit(NO_SEPARATOR)).alias("error"),
    )


def filter_page_names(pages: DataFrame) -> DataFrame:
    """Mark records whose name is empty or contains ``~`` with ``error = 'bad_name'``.

    An earlier error is kept. Names are not trimmed, so a name of spaces is valid.
    """
    return pages.withColumn(
        "error",
        F.coalesce(F.col("error"), F.when(~is_valid_name("node_id"), F.lit(BAD_NAME))),
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, rejected); rejected rows keep their ``error`` as ``reason``."""
    accepted = parsed.where(F.col("error").isNull())
    rejected = parsed.where(F.col("error").isNotNull()).withColumnRenamed("error", "reason")
    return accepted, rejected
