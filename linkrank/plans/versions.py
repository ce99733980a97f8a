"""Jobs that follow pages through time: when links existed, and which pages to crawl next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.links import is_valid_name
from linkrank.operators.links import REJECT_PAGE, record_links
from linkrank.operators.rank import rank_order
from linkrank.plans.dump import build_dump_graph
from linkrank.plans.feed import pagerank
from linkrank.session import kept_table, work_dir
from linkrank.sources.tables import read_table
from linkrank.streaming.updates import edit_records


def changes_of_pages(updates: DataFrame) -> DataFrame:
    """Edits and deletions, one per page and time: that with the greatest ``update_id``."""
    own = updates.where(F.col("action").isin("edit", "delete"))
    last = own.groupBy("page", "edited_at").agg(F.max("update_id").alias("update_id"))
    return own.join(last, ["page", "edited_at", "update_id"], "left_semi").dropDuplicates(["update_id"])


def link_times(first: DataFrame, updates: DataFrame) -> DataFrame:
    """``src, dst, valid_from, valid_to``: each unbroken time in which a link existed.

    ``first`` holds the links (``node_id, links``) before all ``updates``; such links
    have no ``valid_from``, and links that still exist have no ``valid_to``.

    A page's versions are numbered, and a link's time is a run of versions without a
    gap. Versions are put in order by their times alone; links join them later, so an
    often edited page costs one task a list of times and not its texts.
    """
    changes = changes_of_pages(updates)
    parsed = record_links(edit_records(changes.where(F.col("action") == "edit")), REJECT_PAGE).where(F.col("error").isNull())
    parsed = kept_table(parsed.select("update_id", "links"), "edited-links")
    in_order = Window.partitionBy("page").orderBy("edited_at")
    versions = changes.select("page", "edited_at", "update_id").withColumn("version", F.row_number().over(in_order))
    versions = kept_table(versions.withColumn("until", F.lead("edited_at").over(in_order)), "page-versions")
    changed = versions.groupBy("page").agg(F.min("edited_at").alias("until"))

    edited = versions.join(parsed, "update_id").select("page", "version", F.col("edited_at").alias("since"), "until", F.explode("links").alias("dst"))
    start = first.select(F.col("node_id").alias("page"), F.explode("links").alias("dst")).join(changed, "page", "left")
    start = start.select("page", F.lit(0).alias("version"), F.lit(None).cast("timestamp").alias("since"), "until", "dst")
    held = start.unionByName(edited)
    run = F.col("version") - F.row_number().over(Window.partitionBy("page", "dst").orderBy("version"))
    return held.withColumn("run", run).groupBy("page", "dst", "run").agg(
        F.min_by("since", "version").alias("valid_from"), F.max_by("until", "version").alias("valid_to")
    ).select(F.col("page").alias("src"), "dst", "valid_from", "valid_to")


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each link between pages existed, so that the graph of any past moment can be looked up."""
    return link_times(build_dump_graph(spark, tables_dir), read_table(spark, tables_dir, "page_updates"))


def due_pages(ranks: DataFrame, anchors: DataFrame, updates: DataFrame) -> DataFrame:
    """``page, reason, last_seen, last_edited, rank`` of pages never visited, or edited since their last visit.

    Ranked pages (``node_id, rank``) and validly named pages of ``updates`` are considered;
    those whose latest update is a deletion are left out.
    """
    seen = anchors.groupBy("page").agg(F.max("seen_at").alias("last_seen"))
    own = updates.where(F.col("action").isin("edit", "delete")).groupBy("page")
    latest = own.agg(F.max(F.struct("edited_at", "update_id", "action")).alias("latest")).select("page", "latest.edited_at", "latest.action")
    known = ranks.select(F.col("node_id").alias("page"), "rank").join(latest, "page", "full").join(seen, "page", "left")
    known = known.where((F.col("rank").isNotNull() | is_valid_name("page")) & ~F.col("action").eqNullSafe("delete"))
    reason = F.when(F.col("last_seen").isNull(), "new").when(F.col("edited_at") > F.col("last_seen"), "changed")
    return known.select("page", reason.alias("reason"), "last_seen", F.col("edited_at").alias("last_edited"), "rank").where("reason IS NOT NULL")


def crawl_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next crawl, written best-ranked pages first and pages without a rank last."""
    due = due_pages(pagerank(spark, tables_dir), *(read_table(spark, tables_dir, name) for name in ("anchors", "page_updates")))
    path = out_dir or work_dir(spark, "crawl-schedule")
    best, name = rank_order(node="page")
    due.orderBy(F.col("rank").isNull(), best, name).write.parquet(path)
    return spark.read.parquet(path)
