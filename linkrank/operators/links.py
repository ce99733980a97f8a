"""Link rules over per-record href arrays (page dumps and page edits).

Each function adds or rewrites an array column with higher-order array
functions, so the work stays row-local: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import (
    BAD_ESCAPE,
    LINK_PATTERN,
    has_malformed_escape,
    link_target,
    url_decode,
    url_decode_keep_raw,
)

REJECT_PAGE = "reject_page"
KEEP_RAW = "keep_raw"


def decode_links(parsed: DataFrame, on_error: str = REJECT_PAGE) -> DataFrame:
    """URL-decode ``hrefs`` into ``decoded``.

    ``on_error='reject_page'``: one malformed escape rejects the whole record
    with ``error = 'bad_escape'`` (an earlier error is kept).
    ``on_error='keep_raw'``: a malformed href is kept undecoded.
    """
    if on_error == KEEP_RAW:
        return parsed.withColumn("decoded", F.transform("hrefs", url_decode_keep_raw))
    if on_error != REJECT_PAGE:
        raise ValueError(f"on_error must be {REJECT_PAGE!r} or {KEEP_RAW!r}, not {on_error!r}")
    bad = F.exists("hrefs", has_malformed_escape)
    return parsed.withColumn("decoded", F.transform("hrefs", url_decode)).withColumn(
        "error", F.coalesce(F.col("error"), F.when(bad, F.lit(BAD_ESCAPE)))
    )


def resolve_link_targets(parsed: DataFrame, pattern: str = LINK_PATTERN) -> DataFrame:
    """``links``: the page names that decoded hrefs point to; other hrefs are dropped."""
    targets = F.transform("decoded", lambda d: link_target(d, pattern))
    return parsed.withColumn("links", F.filter(targets, lambda t: t.isNotNull()))


def drop_self_links(parsed: DataFrame) -> DataFrame:
    """Remove targets equal to the record's own name (exact comparison)."""
    return parsed.withColumn("links", F.array_remove("links", F.col("node_id")))


def dedupe_links(parsed: DataFrame) -> DataFrame:
    """Keep each target once, sorted ascending in binary order."""
    return parsed.withColumn("links", F.array_sort(F.array_distinct("links")))


def record_links(extracted: DataFrame, on_error: str = REJECT_PAGE, pattern: str = LINK_PATTERN) -> DataFrame:
    """From extracted ``hrefs`` to the distinct, sorted, non-self ``links`` of each record."""
    out = dedupe_links(drop_self_links(resolve_link_targets(decode_links(extracted, on_error), pattern)))
    return out.drop("decoded")
