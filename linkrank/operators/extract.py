"""Href extraction from page HTML on the executors.

HTML needs a tokenizer, which Spark's built-in functions do not offer, so each
extractor is an Arrow UDF around a small per-row helper from
:mod:`linkrank.functions.html`. Rows that already carry an error are handed to
the UDF with NULL HTML, so rejected pages are never parsed.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.html import Page, lenient_hrefs, read_page, strict_hrefs
from linkrank.functions.links import MALFORMED_XML
from linkrank.functions.text import count_words, link_phrase

_HREFS = pa.list_(pa.string())
#: Pages that a worker holds in parsed form at a time.
PAGES = 64


def _evaluate_once(udf):
    """Keep the optimizer from copying the UDF into pushed-down filters.

    The extractors are deterministic, but a filter on a column derived from
    their output would otherwise be pushed below the projection and parse
    every page a second time; a non-deterministic mark stops that rewrite.
    """
    return udf.asNondeterministic()


def _page_udf(kind: str, arrow: pa.DataType, read: Callable[[str], object]):
    """A UDF from HTML to what ``read`` makes of each page.

    Only ``PAGES`` pages at a time are Python objects, which take many times the memory
    of their text, so that a worker needs no more for large batches than for small ones.
    """

    @F.arrow_udf(kind)
    def run(html: pa.Array) -> pa.Array:
        found = [pa.array([], arrow)]
        for at in range(0, len(html), PAGES):
            texts = html.slice(at, PAGES).to_pylist()
            found.append(pa.array([None if text is None else read(text) for text in texts], arrow))
        return pa.concat_arrays(found)

    return _evaluate_once(run)


def lenient_hrefs_udf(tag: str = "div", element_id: str | None = "bodyContent"):
    """A UDF from HTML to the array of container hrefs (lenient parsing)."""
    return _page_udf("array<string>", _HREFS, lambda html: lenient_hrefs(html, tag, element_id))


def strict_hrefs_udf(tag: str = "div", element_id: str | None = "bodyContent"):
    """A UDF from HTML to the array of container hrefs, NULL when not well-formed XML."""
    return _page_udf("array<string>", _HREFS, lambda html: strict_hrefs(html, tag, element_id))


def _usable_html() -> Column:
    return F.when(F.col("error").isNull(), F.col("html"))


def extract_links(pages: DataFrame, tag: str = "div", element_id: str | None = "bodyContent") -> DataFrame:
    """Add ``hrefs``: anchors inside the container, tolerating broken HTML.

    A page without a container has an empty list; a rejected record has NULL.
    """
    return pages.withColumn("hrefs", lenient_hrefs_udf(tag, element_id)(_usable_html())).drop("html")


def extract_links_strict(pages: DataFrame, tag: str = "div", element_id: str | None = "bodyContent") -> DataFrame:
    """Add ``hrefs`` for pages that are well-formed XML; others get ``error = 'malformed_xml'``."""
    out = pages.withColumn("hrefs", strict_hrefs_udf(tag, element_id)(_usable_html())).drop("html")
    return out.withColumn(
        "error",
        F.coalesce(F.col("error"), F.when(F.col("hrefs").isNull(), F.lit(MALFORMED_XML))),
    )


def _extract_with(pages: DataFrame, name: str, kind: str, arrow: pa.DataType, content: Callable[[Page], object]) -> DataFrame:
    """Add ``hrefs`` as :func:`extract_links` does, and what ``content`` makes of the same parse."""
    result = pa.struct([("hrefs", _HREFS), ("content", arrow)])

    def read(html: str) -> dict[str, object]:
        page = read_page(html)
        return {"hrefs": [link.href for link in page.links], "content": content(page)}

    read_once = _page_udf(f"struct<hrefs:array<string>,content:{kind}>", result, read)(_usable_html())
    return pages.withColumn("page", read_once).drop("html").select("*", "page.hrefs", F.col("page.content").alias(name)).drop("page")


def extract_words(pages: DataFrame) -> DataFrame:
    """Add ``hrefs`` and ``words``: how often each word occurs in the text of the container."""
    kind = pa.map_(pa.string(), pa.int64())
    return _extract_with(pages, "words", "map<string,bigint>", kind, lambda page: list(count_words(page.text).items()))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``hrefs`` and ``stretches``: the text of the container, cut at every tag and comment."""
    return _extract_with(pages, "stretches", "array<string>", pa.list_(pa.string()), lambda page: list(page.text))


def extract_link_texts(pages: DataFrame) -> DataFrame:
    """Add ``hrefs`` and ``phrases``: the text of each of these links."""
    return _extract_with(
        pages, "phrases", "array<string>", pa.list_(pa.string()), lambda page: [link_phrase(link.text) for link in page.links]
    )
