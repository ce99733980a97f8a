"""Jobs over the text of a page dump: a search index, batch search, and a dictionary of link texts.

Each job parses a page once, for its links and its text together. Pages are the
accepted records of the dump graph; records of one name form one page, and lines
that occur twice count once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.links import link_target, url_decode
from linkrank.functions.text import WORD, distinct_words, folded_text, spaced
from linkrank.operators.extract import extract_link_texts, extract_text, extract_words
from linkrank.operators.graph import graph_from_adjacency
from linkrank.operators.graph import merge_duplicate_pages as merge_pages
from linkrank.operators.links import record_links
from linkrank.operators.mentions import FILTER_BITS, find_names
from linkrank.operators.rank import PowerIteration, rank_order, ranks_of, top_n_per_group
from linkrank.plans.dump import named_records
from linkrank.session import kept_table, work_dir
from linkrank.sources.tables import read_table

#: Folders that an index is dealt into by word; a lookup opens one of them.
INDEX_SHARDS = 64


def _accepted_pages(lines: DataFrame, extract) -> DataFrame:
    """Accepted records with ``links`` and what ``extract`` found, parsed once and kept; ``record`` numbers them."""
    records = named_records(lines).withColumn("digest", F.sha2("html", 256))
    accepted = record_links(extract(records).withColumn("raw", F.col("hrefs"))).where(F.col("error").isNull())
    return kept_table(accepted.drop("hrefs", "error").withColumn("record", F.monotonically_increasing_id()), "pages")


def _each_line_once(pages: DataFrame) -> DataFrame:
    """Leaves out records whose line has occurred before. Only digests are compared, and no page text is moved."""
    same = ["node_id", "digest"]
    copies = pages.groupBy(*same).agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = pages.select("record", *same).join(copies, same).where("record > first").select("record")
    return pages.join(repeated, "record", "left_anti")


# ---------------------------------------------------------------- search index


def search_index(lines: DataFrame) -> DataFrame:
    """``word, node_id, n, rank``: for each word the pages that hold it, how often, and the page's rank."""
    pages = _accepted_pages(lines, extract_words)
    graph = graph_from_adjacency(kept_table(merge_pages(pages.select("node_id", "links")), "graph"))
    ranks = ranks_of(PowerIteration(graph).run())
    # Ranks join before words are unfolded; pages then lie together by name, as the counts need.
    ranked = _each_line_once(pages).select("node_id", "words").join(ranks, "node_id")
    words = ranked.select("node_id", "rank", F.explode("words").alias("word", "n"))
    return words.groupBy("node_id", "word", "rank").agg(F.sum("n").alias("n")).select("word", "node_id", "n", "rank")


def _shard(word, shards: int):
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def write_search_index(index: DataFrame, path: str, shards: int = INDEX_SHARDS) -> None:
    """Write an index so that a lookup reads little of it.

    A word's folder follows from the word alone. Within a folder, rows are sorted by
    word over its files, so the files' statistics rule out most of the rest. A word
    found on very many pages spreads over several files.
    """
    dealt = index.withColumn("shard", _shard(F.col("word"), shards)).repartitionByRange("shard", "word", "node_id")
    dealt.sortWithinPartitions("shard", "word", "node_id").write.partitionBy("shard").option("parquet.block.size", 16 << 20).parquet(path)


def look_up(spark: SparkSession, path: str, word: str, shards: int = INDEX_SHARDS) -> DataFrame:
    """The rows of one word, in any spelling, from an index written with as many ``shards``."""
    word = F.lit(folded_text(word))
    return read_search_index(spark, path).where((F.col("word") == word) & (F.col("shard") == _shard(word, shards))).drop("shard")


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, node_id string, n bigint, rank double, shard int").parquet(path)


def dump_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search index of the dump, written for lookups by word."""
    path = out_dir or work_dir(spark, "search-index")
    write_search_index(search_index(read_table(spark, tables_dir, "dump_lines")), path)
    return read_search_index(spark, path).drop("shard")


# ---------------------------------------------------------------- link texts


def link_texts(lines: DataFrame) -> DataFrame:
    """``text, target, n_links, share``: where each link text leads, and with what share of its links."""
    pages = _each_line_once(_accepted_pages(lines, extract_link_texts))
    links = pages.select("node_id", F.inline(F.arrays_zip("raw", "phrases"))).where("phrases <> ''")
    links = links.select("node_id", F.col("phrases").alias("text"), link_target(url_decode("raw")).alias("target"))
    counted = links.where("target <> node_id").groupBy("text", "target").agg(F.count(F.lit(1)).alias("n_links"))
    counted = kept_table(counted, "link-texts")
    totals = counted.groupBy("text").agg(F.sum("n_links").alias("total"))
    return counted.join(totals, "text").select("text", "target", "n_links", (F.col("n_links") / F.col("total")).alias("share"))


def link_text_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every link text of the dump, the pages it leads to, to recognise mentions of pages in other text."""
    return link_texts(read_table(spark, tables_dir, "dump_lines"))


# ---------------------------------------------------------------- mentions


@F.pandas_udf(T.StringType())
def _name_in_text(names: pd.Series) -> pd.Series:
    """How a page's name is written in text; null if it has no letter or digit."""
    return names.map(lambda name: spaced(name).strip(" ") if WORD.search(name) else None)


def missing_links(lines: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``node_id, mentioned, n_mentions``: pages that a page names in its text, but doesn't link to.

    Names count as they are written, but for underscores and white space. Where a page
    links to what it mentions in any of its records, nothing is missing.
    """
    pages = _accepted_pages(lines, extract_text)
    names = pages.select("node_id").distinct().select(F.col("node_id").alias("mentioned"), _name_in_text("node_id").alias("name"))
    names = kept_table(names.where("name IS NOT NULL"), "names")
    found = find_names(_each_line_once(pages), names, filter_bits).join(pages.select("record", "node_id"), "record")
    counts = found.groupBy("node_id", "name").agg(F.sum("n").alias("n_mentions"))
    mentions = counts.join(names, "name").where("mentioned <> node_id").select("node_id", "mentioned", "n_mentions")
    links = pages.select("node_id", F.explode("links").alias("mentioned"))
    return mentions.join(links, ["node_id", "mentioned"], "left_anti")


def unlinked_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that name another article without linking to it, to suggest the links that are missing."""
    return missing_links(read_table(spark, tables_dir, "dump_lines"))


# ---------------------------------------------------------------- search


def search(index: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """``search, node_id, rank, pos``: for each search the ``k`` best-ranked pages that hold all its words.

    Searches with the same words are answered once. Pages are taken from the list
    of a search's rarest word, and looked up in the lists of its other words.
    """
    asked = kept_table(searches.select("search").distinct().select("search", distinct_words("search").alias("words")), "searches")
    sets = asked.where(F.size("words") > 0).select("words").distinct()
    held = index.groupBy("word").agg(F.count(F.lit(1)).alias("pages"))
    known = sets.select("words", F.explode("words").alias("word")).join(held, "word")
    known = known.groupBy("words").agg(F.min(F.struct("pages", "word"))["word"].alias("rarest"), F.count(F.lit(1)).alias("n"))
    known = known.where(F.col("n") == F.size("words")).drop("n")

    some = known.join(index.select(F.col("word").alias("rarest"), "node_id", "rank"), "rarest")
    one_word, more = some.where(F.size("words") == 1), some.where(F.size("words") > 1)
    others = more.select("words", "node_id", "rank", F.explode(F.array_remove("words", F.col("rarest"))).alias("word"))
    others = others.join(index.select("word", "node_id"), ["word", "node_id"], "left_semi")
    all_held = others.groupBy("words", "node_id", "rank").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("words") - 1)
    found = one_word.select("words", "node_id", "rank").unionByName(all_held.select("words", "node_id", "rank"))
    best = top_n_per_group(found, "words", rank_order(), k)
    return asked.join(best, "words").select("search", "node_id", "rank", "pos")


def search_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-ranked articles for each text that links in the dump carry, taken as what readers search for."""
    index = dump_search_index(spark, tables_dir)
    return search(index, link_text_dictionary(spark, tables_dir).select(F.col("text").alias("search")))
