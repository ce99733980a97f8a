"""Streaming jobs over page updates (``update_id, page, action, html,
edited_at, received_at``): edits and deletions of wiki pages, delivered at
least once and partly late.

Each job reads the updates as a Structured Streaming source, keeps what it
must remember in the stream's state store or in epoch-committed tables, and
is restartable from its checkpoint folder without losing or repeating events.
The ``(spark, tables_dir)`` functions process everything available and
return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.links import BAD_NAME, is_valid_name
from linkrank.functions.text import utc_date
from linkrank.operators.extract import extract_links
from linkrank.operators.links import REJECT_PAGE, decode_links, record_links
from linkrank.session import work_dir
from linkrank.sinks.epochs import EpochTable, newest_versions
from linkrank.streaming.sources import for_each_epoch, run_available, table_stream

NO_HTML = "no_html"
EVENT_COLUMNS = ["update_id", "page", "action", "html", "edited_at", "received_at"]
STATE_SCHEMA = "page STRING, update_id BIGINT, action STRING, html STRING, edited_at TIMESTAMP"


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "page_updates")


# ---------------------------------------------------------------- exactly-once events


def dedupe_updates(spark: SparkSession, updates: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Append each distinct ``update_id`` once to a parquet table, however late it comes.

    The stream's state store remembers every id seen (a RocksDB store keeps
    that on disk at scale); the file sink's commit log makes the appends
    exactly-once across restarts.
    """
    writer = updates.select(*EVENT_COLUMNS).dropDuplicates(["update_id"]).writeStream.format("parquet").option(
        "path", table_dir
    )
    run_available(writer, checkpoint)
    return spark.read.parquet(table_dir)


def stream_dedupe_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update stream turned into an exactly-once event table."""
    root = work_dir(spark, "updates-dedupe")
    return dedupe_updates(spark, _updates(spark, tables_dir), f"{root}/events", f"{root}/checkpoint")


# ---------------------------------------------------------------- current page versions


def latest_per_page(events: DataFrame) -> DataFrame:
    """One row per page: its latest event by ``(edited_at, update_id)``, deletes included."""
    cols = ["page", "update_id", "action", "html", "edited_at"]
    order = F.struct("edited_at", "update_id")
    return events.groupBy("page").agg(F.max_by(F.struct(*cols), order).alias("e")).select(
        *[F.col(f"e.{c}").alias(c) for c in cols]
    )


def upsert_page_state(spark: SparkSession, updates: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Keep the events of a page table up to date; returns every page's latest event.

    A micro-batch adds the latest event of each page it names and leaves the rest of
    the table alone. The latest is that with the greatest ``(edited_at, update_id)``,
    so an older event never hides a newer one, and a repeated event changes nothing;
    deletes are kept, so that a late, older edit cannot bring a deleted page back. No
    stream state is needed.
    """
    table = EpochTable(spark, table_dir, STATE_SCHEMA)

    def add(batch: DataFrame, epoch: int) -> None:
        table.write(latest_per_page(batch), epoch)

    run_available(updates.writeStream.foreachBatch(add), checkpoint)
    return latest_per_page(table.read())


def page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "page-state")
    return upsert_page_state(spark, _updates(spark, tables_dir), f"{root}/pages", f"{root}/checkpoint")


def stream_page_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every page that exists after the update stream."""
    return page_state(spark, tables_dir).where(F.col("action") == "edit").select("page", "update_id", "edited_at", "html")


# ---------------------------------------------------------------- hourly counts


def keep_newest(spark: SparkSession, aggregated: DataFrame, keys: list[str], schema: str, table_dir: str, checkpoint: str):
    """Write an update-mode aggregation into a table keyed by ``keys``; returns its current rows."""
    table = EpochTable(spark, table_dir, f"{schema}, version BIGINT")

    def add(batch: DataFrame, epoch: int) -> None:
        table.write(batch.withColumn("version", F.lit(epoch).cast("long")), epoch)

    run_available(aggregated.writeStream.outputMode("update").foreachBatch(add), checkpoint)
    return newest_versions(table.read(), *keys)


def stream_edits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, deletions and distinct pages per UTC hour of edit time; late events update their hour."""
    root = work_dir(spark, "edits-per-hour")
    per_page = (
        _updates(spark, tables_dir)
        .dropDuplicates(["update_id"])
        .groupBy(F.window("edited_at", "1 hour").start.alias("window_start"), "page")
        .agg(
            F.count(F.when(F.col("action") == "edit", F.lit(1))).alias("n_edits"),
            F.count(F.when(F.col("action") == "delete", F.lit(1))).alias("n_deletes"),
        )
    )
    schema = "window_start TIMESTAMP, page STRING, n_edits BIGINT, n_deletes BIGINT"
    table = keep_newest(spark, per_page, ["window_start", "page"], schema, f"{root}/hour_pages", f"{root}/checkpoint")
    return table.groupBy("window_start").agg(
        F.sum("n_edits").cast("long").alias("n_edits"),
        F.sum("n_deletes").cast("long").alias("n_deletes"),
        F.count(F.lit(1)).alias("n_pages"),
    )


def stream_edits_per_hour_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts emitted once a one-hour event-time watermark passes the hour.

    Events later than the watermark are dropped, so state stays bounded; an
    hour is written once, final, to an append-only parquet table.
    """
    root = work_dir(spark, "edits-per-hour-watermark")
    hourly = (
        _updates(spark, tables_dir)
        .withWatermark("edited_at", "1 hour")
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("edited_at", "1 hour"))
        .agg(
            F.count(F.when(F.col("action") == "edit", F.lit(1))).alias("n_edits"),
            F.count(F.when(F.col("action") == "delete", F.lit(1))).alias("n_deletes"),
            F.approx_count_distinct("page").alias("n_pages"),
        )
        .select(F.col("window.start").alias("window_start"), "n_edits", "n_deletes", "n_pages")
    )
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", f"{root}/hours")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/hours")


def stream_late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: events, events later than one hour, and the longest delay in seconds."""
    root = work_dir(spark, "late-updates")
    delay_us = F.unix_micros("received_at") - F.unix_micros("edited_at")
    daily = (
        _updates(spark, tables_dir)
        .dropDuplicates(["update_id"])
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(delay_us > F.lit(3600 * 1_000_000), F.lit(1))).alias("n_late"),
            F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
        )
    )
    schema = "day DATE, n_events BIGINT, n_late BIGINT, max_delay_seconds BIGINT"
    return keep_newest(spark, daily, ["day"], schema, f"{root}/days", f"{root}/checkpoint")


# ---------------------------------------------------------------- edits through the link rules


def edit_records(edits: DataFrame) -> DataFrame:
    """Edits as page records with ``error``: ``bad_name``, ``no_html``, or ``bad_escape`` after extraction."""
    records = edits.select(
        "update_id",
        F.col("page").alias("node_id"),
        "html",
        F.when(~F.coalesce(is_valid_name("page"), F.lit(False)), F.lit(BAD_NAME))
        .when(F.col("html").isNull(), F.lit(NO_HTML))
        .alias("error"),
    )
    return decode_links(extract_links(records), REJECT_PAGE).drop("decoded")


def stream_update_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine edits the link rules cannot use, with the reason; usable edits flow to their own table."""
    root = work_dir(spark, "update-rejects")
    rejects = EpochTable(spark, f"{root}/rejects", "update_id BIGINT, page STRING, reason STRING")
    accepted = EpochTable(spark, f"{root}/accepted", "update_id BIGINT, page STRING, hrefs ARRAY<STRING>")
    edits = _updates(spark, tables_dir).where(F.col("action") == "edit").dropDuplicates(["update_id"])

    def route(batch: DataFrame, epoch: int) -> None:
        checked = edit_records(batch).persist()
        rejects.write(
            checked.where(F.col("error").isNotNull()).select(
                "update_id", F.col("node_id").alias("page"), F.col("error").alias("reason")
            ),
            epoch,
        )
        accepted.write(
            checked.where(F.col("error").isNull()).select("update_id", F.col("node_id").alias("page"), "hrefs"), epoch
        )
        checked.unpersist()

    run_available(edits.writeStream.foreachBatch(for_each_epoch(route)), f"{root}/checkpoint")
    return rejects.read()


def stream_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per update: article links it adds and removes against the page's previous version.

    The exactly-once event table is kept by the dedupe stream; changes are then
    derived per page in event order, the first event comparing with the
    page's links in the dump graph.
    """
    from linkrank.plans.dump import build_dump_graph

    events = stream_dedupe_updates(spark, tables_dir)
    edits = events.where(F.col("action") == "edit")
    parsed = record_links(edit_records(edits), REJECT_PAGE)
    targets = parsed.select(
        "update_id", F.when(F.col("error").isNull(), F.col("links")).alias("links")
    )
    empty = F.array().cast("array<string>")
    versions = events.join(targets, "update_id", "left").select(
        "update_id", "page", "edited_at", F.coalesce(F.col("links"), empty).alias("links")
    )
    base = build_dump_graph(spark, tables_dir).select(F.col("node_id").alias("page"), F.col("links").alias("base"))
    order = Window.partitionBy("page").orderBy("edited_at", "update_id")
    with_prev = versions.join(base, "page", "left").withColumn(
        "prev", F.coalesce(F.lag("links").over(order), F.col("base"), empty)
    )
    return with_prev.select(
        "update_id",
        "page",
        F.array_sort(F.array_except("links", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "links")).alias("removed"),
    )


# ---------------------------------------------------------------- ranks over the updated dump


def updated_records(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Dump lines with every updated page replaced by its latest edit, or removed by a delete."""
    from linkrank.operators.records import split_page_records

    names = split_page_records(lines.select(F.col("value").alias("line"), "value")).select(
        F.col("line").alias("value"), "node_id"
    )
    kept = names.join(state.select(F.col("page").alias("node_id")), "node_id", "left_anti").select("value")
    edited = state.where(F.col("action") == "edit").select(F.concat("page", F.lit(":"), "html").alias("value"))
    return kept.unionByName(edited)


def stream_current_graph_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 of the dump ranking after the edit stream has been applied."""
    from linkrank.plans.dump import rank_pages
    from linkrank.sources.tables import read_table

    lines = read_table(spark, tables_dir, "dump_lines")
    return rank_pages(updated_records(lines, page_state(spark, tables_dir)))


def rank_change_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 nodes whose rank moved most once the edit stream is applied to the dump."""
    from linkrank.operators.rank import significant_change, top_k
    from linkrank.plans.dump import rank_all
    from linkrank.sources.tables import read_table

    lines = read_table(spark, tables_dir, "dump_lines")
    before = rank_all(lines).select("node_id", F.col("rank").alias("rank_before"))
    after = rank_all(updated_records(lines, page_state(spark, tables_dir))).select(
        "node_id", F.col("rank").alias("rank_after")
    )
    both = before.join(after, "node_id", "full").select(
        "node_id",
        F.coalesce("rank_before", F.lit(0.0)).alias("rank_before"),
        F.coalesce("rank_after", F.lit(0.0)).alias("rank_after"),
    ).withColumn("delta", F.col("rank_after") - F.col("rank_before"))
    order = [significant_change("rank_before", "rank_after").desc(), F.col("node_id").desc()]
    return top_k(both, 100, order).select("node_id", "rank_before", "rank_after", "delta", "pos")
