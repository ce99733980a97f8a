"""Jobs over a wiki page dump: lines of ``name:html``.

The ranking job reads the dump, splits records, rejects unusable ones with a
reason, extracts the article links of each page, merges duplicate names,
builds the graph (link-only pages are nodes too), ranks it and writes the
best ``k`` pages. :func:`rank_pages` is the part between source and sink.

Table-level functions take ``(spark, tables_dir)`` and read ``dump_lines``
(``dump_file, line_no, value``) from that folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.links import (
    has_malformed_escape,
    header_target,
    is_external,
    link_target,
    url_decode,
)
from linkrank.operators.extract import extract_links, extract_links_strict
from linkrank.operators.graph import Graph, empty_links, graph_from_adjacency, merged_nodes
from linkrank.operators.graph import merge_duplicate_pages as merge_pages
from linkrank.operators.links import KEEP_RAW, REJECT_PAGE, record_links
from linkrank.operators.rank import (
    DEFAULT_ALPHA,
    DEFAULT_ITERATIONS,
    DEFAULT_K,
    PowerIteration,
    RankState,
    check_parameters,
    ranks_of,
    top_k_ranks,
)
from linkrank.operators.records import filter_page_names as mark_bad_names
from linkrank.operators.records import split_page_records as split_records
from linkrank.operators.records import split_rejects as split_accepted
from linkrank.session import work_dir
from linkrank.sinks.text import refuse_existing, write_all_ranks, write_top_ranks
from linkrank.sources.tables import read_table

LENIENT = "lenient"
STRICT = "strict"
RECORD_KEYS = ["dump_file", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def named_records(lines: DataFrame) -> DataFrame:
    """Records split at the first colon, with ``no_separator`` and ``bad_name`` errors set."""
    return mark_bad_names(split_records(lines))


def parse_records(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Per line: its keys, ``node_id``, distinct sorted non-self ``links`` and ``error``.

    ``mode='lenient'`` tolerates broken HTML and rejects a page with a
    malformed escape; ``mode='strict'`` rejects pages that are not well-formed
    XML and keeps malformed hrefs undecoded.
    """
    if mode not in (LENIENT, STRICT):
        raise ValueError(f"mode must be {LENIENT!r} or {STRICT!r}, not {mode!r}")
    records = named_records(lines)
    if mode == LENIENT:
        return record_links(extract_links(records), on_error=REJECT_PAGE).drop("hrefs")
    return record_links(extract_links_strict(records), on_error=KEEP_RAW).drop("hrefs")


def graph_adjacency(parsed: DataFrame) -> DataFrame:
    """The merged adjacency ``node_id, links`` of the accepted records."""
    accepted, _ = split_accepted(parsed)
    return merge_pages(accepted.select("node_id", "links"))


def dump_graph(parsed: DataFrame) -> Graph:
    """The dump graph, its adjacency persisted so the HTML is parsed once per job."""
    accepted, _ = split_accepted(parsed)
    adjacency = merge_pages(accepted.select("node_id", "links")).persist(StorageLevel.MEMORY_AND_DISK)
    return graph_from_adjacency(adjacency)


def rank_pages(
    lines: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_K,
    mode: str = LENIENT,
) -> DataFrame:
    """The best ``k`` pages of a dump: ``node_id, rank, pos``; ties go to the greater name."""
    check_parameters(alpha, iterations, k)
    graph = dump_graph(parse_records(lines, mode))
    state = PowerIteration(graph, alpha).run(iterations)
    return top_k_ranks(ranks_of(state), k)


def rank_all(
    lines: DataFrame, alpha: float = DEFAULT_ALPHA, iterations: int = DEFAULT_ITERATIONS, mode: str = LENIENT
) -> DataFrame:
    """``node_id, rank`` for every node of a dump's graph, link-only and isolated nodes included."""
    check_parameters(alpha, iterations, 0)
    graph = dump_graph(parse_records(lines, mode))
    return ranks_of(PowerIteration(graph, alpha).run(iterations))


def run_ranking_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_K,
    mode: str = LENIENT,
    write_all: bool = False,
) -> DataFrame:
    """The whole job from text files to ``output_path/TopKRanks``.

    Parameters are checked before anything is read. Unusable records are
    written with their reason to ``output_path/Rejects`` and the job goes on
    with the rest. ``output_path/RunReport`` holds the node count and the dangling
    mass used by each step. Existing ranks in ``output_path`` are an error,
    found before anything is read.
    """
    from linkrank.sources.dump import read_page_dump

    check_parameters(alpha, iterations, k)
    refuse_existing(spark, output_path)
    lines = read_page_dump(spark, input_path)
    parsed = parse_records(lines, mode).persist(StorageLevel.MEMORY_AND_DISK)
    _, rejected = split_accepted(parsed)
    rejected.select("node_id", "reason").write.mode("errorifexists").parquet(f"{output_path}/Rejects")
    graph = dump_graph(parsed)
    state = PowerIteration(graph, alpha).run(iterations)
    top = top_k_ranks(ranks_of(state), k)
    write_top_ranks(top, output_path)
    run_report(spark, state).write.mode("errorifexists").parquet(f"{output_path}/RunReport")
    if write_all:
        write_all_ranks(ranks_of(state), output_path)
    parsed.unpersist()
    return top


def run_report(spark: SparkSession, state: RankState) -> DataFrame:
    """``iteration, dangling_mass, n_nodes``: one row per ranking step."""
    steps = [(i + 1, float(d), state.n_nodes) for i, d in enumerate(state.trace)]
    return spark.createDataFrame(steps, "iteration INT, dangling_mass DOUBLE, n_nodes BIGINT")


# ---------------------------------------------------------------- record steps


def split_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dump line split into name and HTML at its first colon."""
    return split_records(_lines(spark, tables_dir)).select(*RECORD_KEYS, "node_id", "html", "error")


def filter_page_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with ``bad_name`` set for empty names or names with ``~``."""
    return named_records(_lines(spark, tables_dir)).select(*RECORD_KEYS, "node_id", "error")


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_records(_lines(spark, tables_dir)).where(F.col("error").isNull())


def extract_body_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hrefs inside the article body of each usable record (lenient parsing)."""
    return extract_links(_usable(spark, tables_dir)).select(*RECORD_KEYS, "node_id", "hrefs")


def extract_body_links_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body hrefs of well-formed XML records; the others get ``malformed_xml``."""
    return extract_links_strict(_usable(spark, tables_dir)).select(*RECORD_KEYS, "node_id", "hrefs", "error")


def extract_header_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets in the page header block: last path segment, no fragment, no ``.html``."""
    hrefs = extract_links(_usable(spark, tables_dir), tag="div", element_id="mw-head")
    targets = F.filter(
        F.transform(F.filter("hrefs", lambda h: ~has_malformed_escape(h)), lambda h: header_target(url_decode(h))),
        lambda t: t.isNotNull(),
    )
    return hrefs.select(*RECORD_KEYS, "node_id", targets.alias("targets"))


def page_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable record: body hrefs and how many survive each link rule."""
    hrefs = extract_links(_usable(spark, tables_dir))
    resolved = F.filter(
        F.transform(F.filter("hrefs", lambda h: ~has_malformed_escape(h)), lambda h: link_target(url_decode(h))),
        lambda t: t.isNotNull(),
    )
    with_resolved = hrefs.withColumn("resolved", resolved)
    non_self = F.array_remove("resolved", F.col("node_id"))
    return with_resolved.select(
        *RECORD_KEYS,
        "node_id",
        F.size("hrefs").alias("n_body_hrefs"),
        F.size(F.filter("hrefs", has_malformed_escape)).alias("n_bad_escape"),
        F.size("resolved").alias("n_resolved"),
        (F.size("resolved") - F.size(non_self)).alias("n_self"),
        F.size(F.array_distinct(non_self)).alias("n_targets"),
    )


def dump_link_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file, what the body hrefs look like, to notice when an export changes how it writes links."""
    parsed = extract_links(named_records(_lines(spark, tables_dir)))
    count = lambda test: F.coalesce(F.sum(F.size(F.filter("hrefs", test))), F.lit(0)).cast("long")
    return parsed.withColumn("hrefs", F.coalesce("hrefs", empty_links())).groupBy("dump_file").agg(
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("n_records"),
        F.sum(F.size("hrefs")).cast("long").alias("n_hrefs"),
        count(lambda h: link_target(url_decode(h)).isNotNull()).alias("n_resolved"),
        count(is_external).alias("n_external"),
        count(lambda h: F.contains(h, F.lit("#"))).alias("n_fragment"),
        count(has_malformed_escape).alias("n_bad_escape"),
    )


def _rejects(lines: DataFrame) -> DataFrame:
    parsed = parse_records(lines, LENIENT)
    _, rejected = split_accepted(parsed)
    return rejected.select(*RECORD_KEYS, "node_id", "reason")


def split_rejects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Unusable records with the first reason that applies, written to a quarantine table."""
    rejected = _rejects(_lines(spark, tables_dir))
    out = quarantine_dir or work_dir(spark, "dump-rejects")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines and distinct names per reason."""
    return _rejects(_lines(spark, tables_dir)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("node_id").alias("n_names")
    )


def repeated_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once, byte for byte, with their copy count."""
    # Lines are told apart by digest and length, so no page text is shuffled.
    lines = _lines(spark, tables_dir).select(
        F.sha2("value", 256).alias("digest"),
        F.octet_length("value").cast("long").alias("value_bytes"),
        F.when(F.instr("value", ":") > 0, F.substring_index("value", ":", 1)).alias("node_id"),
    )
    copies = lines.groupBy("digest", "value_bytes", "node_id").agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.where(F.col("n_copies") >= 2).select("node_id", "n_copies", "value_bytes")


def dump_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, bytes, longest line and quarantined lines."""
    lines = _lines(spark, tables_dir)
    size = lines.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value")).cast("long").alias("n_bytes"),
        F.max(F.octet_length("value")).cast("long").alias("max_line_bytes"),
    )
    rejected = _rejects(lines).groupBy("dump_file").agg(F.count(F.lit(1)).alias("n_rejected"))
    return size.join(rejected, "dump_file", "left").select(
        "dump_file", "n_lines", "n_bytes", "max_line_bytes", F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected")
    )


# ---------------------------------------------------------------- graph


def build_dump_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump graph as ``node_id, links``."""
    return graph_adjacency(parse_records(_lines(spark, tables_dir), LENIENT))


def merge_duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with several accepted records: record count, surviving list, all targets."""
    accepted, _ = split_accepted(parse_records(_lines(spark, tables_dir), LENIENT))
    per_name = accepted.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(F.when(F.size("links") > 0, F.col("links"))).alias("links"),
        F.collect_set("links").alias("lists"),
    ).where(F.col("n_records") >= 2)
    return per_name.select(
        "node_id",
        "n_records",
        F.coalesce(F.col("links"), empty_links()).alias("links"),
        F.array_sort(F.array_distinct(F.flatten("lists"))).alias("all_targets"),
    )


def wanted_pages(accepted: DataFrame) -> DataFrame:
    """``node_id, n_referrers``: names that accepted records (``node_id, links``) link to but none of them has."""
    nodes = merged_nodes(accepted)
    # Each node names itself once and each of its targets once, so the pages are parsed once.
    itself = F.array(F.struct(F.col("node_id"), F.col("is_page"), F.lit(0).alias("referrers")))
    named = F.transform(
        "links", lambda t: F.struct(t.alias("node_id"), F.lit(False).alias("is_page"), F.lit(1).alias("referrers"))
    )
    counted = nodes.select(F.explode(F.concat(itself, named)).alias("e")).select("e.*").groupBy("node_id").agg(
        F.bool_or("is_page").alias("is_page"), F.sum("referrers").alias("n_referrers")
    )
    return counted.where(~F.col("is_page")).select("node_id", "n_referrers")


def red_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes without an accepted record, with the number of pages whose list names them."""
    accepted, _ = split_accepted(parse_records(_lines(spark, tables_dir), LENIENT))
    return wanted_pages(accepted.select("node_id", "links"))


# ---------------------------------------------------------------- ranking jobs


def _dump_state(spark: SparkSession, tables_dir: str, alpha=DEFAULT_ALPHA, iterations=DEFAULT_ITERATIONS, mode=LENIENT):
    check_parameters(alpha, iterations, 0)
    graph = dump_graph(parse_records(_lines(spark, tables_dir), mode))
    return PowerIteration(graph, alpha).run(iterations)


def _write_top(spark: SparkSession, top: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    write_top_ranks(top, out_dir or work_dir(spark, name))
    return top


def rank_dump_top_k(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job on the dump: 10 steps, teleport 0.15, writes the 100 best."""
    top = top_k_ranks(ranks_of(_dump_state(spark, tables_dir)), DEFAULT_K)
    return _write_top(spark, top, out_dir, "dump-top-ranks")


def rank_dump_top_k_strict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job with the strict XHTML extractor."""
    top = top_k_ranks(ranks_of(_dump_state(spark, tables_dir, mode=STRICT)), DEFAULT_K)
    return _write_top(spark, top, out_dir, "dump-top-ranks-strict")


def rank_dump_all_ranks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rank of every node of the dump graph, also written as ``AllRanks`` text."""
    ranks = ranks_of(_dump_state(spark, tables_dir))
    write_all_ranks(ranks, out_dir or work_dir(spark, "dump-all-ranks"))
    return ranks


def rank_dump_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node count and the dangling mass going into each of the 10 steps."""
    return run_report(spark, _dump_state(spark, tables_dir))


def rank_dump_custom_parameters(
    spark: SparkSession, tables_dir: str, alpha: float = 0.3, iterations: int = 25, k: int = 50
) -> DataFrame:
    """The dump ranking with teleport 0.3, 25 steps and the 50 best; parameters checked first."""
    check_parameters(alpha, iterations, k)
    return top_k_ranks(ranks_of(_dump_state(spark, tables_dir, alpha, iterations)), k)


def rank_dump_resume_after_stop(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The dump ranking stored step by step, so a stopped run restarts where it stopped."""
    from linkrank.plans.resumable import resumable_ranks

    def build_graph() -> DataFrame:
        return graph_adjacency(parse_records(_lines(spark, tables_dir), LENIENT))

    return resumable_ranks(spark, build_graph, state_dir or work_dir(spark, "dump-rank-state"))


def rank_sources_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best from the dump against the 100 best from the anchor feed."""
    from linkrank.plans.feed import pagerank as feed_ranks

    a = top_k_ranks(ranks_of(_dump_state(spark, tables_dir)), DEFAULT_K).select(
        "node_id", F.col("pos").alias("dump_pos"), F.col("rank").alias("dump_rank")
    )
    b = top_k_ranks(feed_ranks(spark, tables_dir), DEFAULT_K).select(
        "node_id", F.col("pos").alias("feed_pos"), F.col("rank").alias("feed_rank")
    )
    return a.join(b, "node_id", "full").select("node_id", "dump_pos", "feed_pos", "dump_rank", "feed_rank")


def top_k_rank_diff_between_modes(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best pages of lenient and of strict extraction side by side, to see what the XHTML rule costs."""
    ranks = {mode: ranks_of(_dump_state(spark, tables_dir, mode=mode)) for mode in (LENIENT, STRICT)}
    best = {mode: top_k_ranks(r, k).select("node_id", F.col("pos").alias(f"{mode}_pos")) for mode, r in ranks.items()}
    found = best[LENIENT].join(best[STRICT], "node_id", "full")
    for mode, r in ranks.items():
        # At most 2 k names are looked up among all ranks.
        listed = r.join(F.broadcast(found.select("node_id")), "node_id", "left_semi")
        found = found.join(listed.select("node_id", F.col("rank").alias(f"{mode}_rank")), "node_id", "left")
    return found.select("node_id", "lenient_pos", "strict_pos", "lenient_rank", "strict_rank")


def rank_dump_convergence_report(spark: SparkSession, tables_dir: str, iterations: int = 30) -> DataFrame:
    """Per step of the dump ranking: the dangling mass it used and the L1 change it made.

    Shows how fast the ranks settle, to choose an iteration count: the change
    shrinks roughly by ``1 - alpha`` per step.
    """
    check_parameters(DEFAULT_ALPHA, iterations, 0)
    it = PowerIteration(dump_graph(parse_records(_lines(spark, tables_dir), LENIENT)), DEFAULT_ALPHA)
    state = it.initial()
    rows = []
    while it.n_nodes and state.iteration < iterations:
        used = state.dangling_mass
        state = it.step(state, track_change=True)
        rows.append((state.iteration, float(used), float(state.change or 0.0)))
    return spark.createDataFrame(rows, "iteration INT, dangling_mass DOUBLE, l1_change DOUBLE")
