"""Shared storage and training samples of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks and nothing before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: str, divisor: int) -> Column:
    """``crc32`` of the id as text (null: empty) modulo ``divisor``: a fixed way to hold out documents."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """The columns ``apart`` and all others in one struct ``row``, so that no column added later clashes with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in apart]
    return docs.select(F.struct(F.lit(True).alias("present"), *others).alias("row"), *apart)


def unpacked(df: DataFrame, columns: list[str], *apart: str) -> DataFrame:
    """The reverse of :func:`packed`: ``columns`` in their old order."""
    return df.select(*(F.col(c) if c in apart else F.col("row")[c].alias(c) for c in columns))


def without_spans(text: str, spans: str, mark: str = "") -> Column:
    """The text with ``mark`` in place of each span (``start, stop`` in UTF-8 bytes, in order)."""
    raw, found = F.col(text).cast("binary"), F.col(spans)

    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(found, i - 1)["stop"])
        stop = F.coalesce(F.get(found, i)["start"], F.octet_length(raw).cast("long"))
        return F.substring(raw, (start + 1).cast("int"), (stop - start).cast("int")).cast("string")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(found)), piece), mark)
