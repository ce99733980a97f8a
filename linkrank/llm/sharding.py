"""Deals documents into shards of equal size that keep copies together.

Documents with equal texts are linked. All documents are first dealt evenly, wherever
their copies are. Balanced label propagation then brings copies together: each round,
every linked document wants to go where most of its neighbours are, and goes if another
document takes its place. Such exchanges run along cycles of shards. Unlinked documents
go wherever they are needed to close one; where there are none left, linked documents
change places in equal numbers. So shard sizes never change, at most one document apart.
Once hardly anything moves, groups that are still split choose among their shards anew.

A group of up to half a shard gathers in one. A larger one may keep a shard more than
it needs, so that it can gather while smaller groups stay where they are.

Groups are counted per shard before they are shuffled, so a group of any size is
fine. Places are numbered within hash buckets of bounded size, whose counts give
each bucket its offset; no shard is ever ordered as a whole. The driver only sees how
many documents want to go from one shard to another.

A null text counts as empty, and empty texts are equal. Rows that repeat, or share
an id, each get a place of their own.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir
from linkrank.sources.tables import read_table

BUCKET_ROWS = 50_000
ROUNDS = 16
#: Rounds in which hardly anything moved, after which the rest stays.
CALM = 8


def _numbered(rows: DataFrame, key: str, name: str, buckets: int) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2 ... within each value of ``key``."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(name)), F.lit(buckets)))
    counts = rows.groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(key).alias("k"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("doc_id", "text_crc32"))
    placed = rows.withColumn("within", within).join(offsets, F.col(key).eqNullSafe(F.col("k")) & (F.col("bucket") == F.col("b")))
    return placed.withColumn(name, F.col("offset") + F.col("within") - 1).drop("bucket", "within", "k", "b", "offset")


def exchanges(wanted: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[Counter, Counter]:
    """How many documents move from one shard to another: those that want to, and unlinked ones that make room.

    Each shard gives away as many as it takes. ``free`` counts the unlinked documents per shard.
    """
    left, free = Counter(wanted), Counter(free)
    moved, filled = Counter(), Counter()
    for start, to in wanted:
        while left[start, to]:
            before, queue = {to: None}, [to]  # the shortest way back to the start
            for at in queue:
                if at == start:
                    break
                for s in free:
                    if s not in before and (left[at, s] or free[at]):
                        before[s] = at
                        queue.append(s)
            if start not in before:
                break
            steps, s = [(start, to)], start
            while before[s] is not None:
                steps.append((before[s], s))
                s = before[s]
            n = min(left[step] or free[step[0]] for step in steps)
            for step in steps:
                if left[step]:
                    left[step] -= n
                    moved[step] += n
                else:
                    free[step[0]] -= n
                    filled[step] += n
    return moved, filled


def _moved(rows: DataFrame, shards: int, total: int, buckets: int, turn: int, anew: bool) -> tuple[DataFrame, int, int]:
    """One round: the rows in their new shards, how many wanted to move, and how many did."""
    held = rows.where("linked").groupBy("text_key", "shard").agg(F.count(F.lit(1)).alias("n"))
    large = F.col("copies") * 2 * shards > total
    most = F.when(F.lit(not anew) | large, -F.col("n")).otherwise(0).alias("most")
    copies = F.sum("n").over(Window.partitionBy("text_key"))
    in_order = F.sort_array(F.collect_list(F.struct(most, F.xxhash64("text_key", "shard", F.lit(turn)), "shard")))  # one entry per shard
    groups = held.withColumn("copies", copies).groupBy("text_key", "copies").agg(in_order.alias("held"))
    needed = F.when(large, F.ceil(F.col("copies") * shards / total) + 1).otherwise(1).cast("int")
    split = groups.where(F.size("held") > needed).select("text_key", F.slice("held.shard", F.lit(1), needed).alias("targets"))
    aimed = rows.join(split, "text_key", "left")
    choice = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.size("targets")).cast("int")
    moves = F.col("targets").isNotNull() & ~F.array_contains("targets", F.col("shard"))
    # Documents queue for a way from shard to shard, unlinked ones for leaving theirs.
    way = F.when(moves, F.col("shard") * shards + F.get("targets", choice)).when(~F.col("linked"), -1 - F.col("shard"))
    aimed = aimed.withColumn("way", way.cast("int")).drop("targets").checkpoint()
    waiting = {r.way: r["count"] for r in aimed.where("way IS NOT NULL").groupBy("way").count().collect()}
    wanted = {divmod(w, shards): n for w, n in sorted(waiting.items()) if w >= 0}
    moved, filled = exchanges(wanted, {s: waiting.get(-1 - s, 0) for s in range(shards)})
    if not moved:
        return rows, sum(wanted.values()), 0
    steps, taken = [(s * shards + to, 0, n, to) for (s, to), n in moved.items()], Counter()
    for (s, to), n in filled.items():
        steps.append((-1 - s, taken[s], taken[s] + n, to))
        taken[s] += n
    values = ", ".join(f"({w}, {first}L, {end}L, {to})" for w, first, end, to in steps)  # two per pair of shards at most
    steps = F.broadcast(rows.sparkSession.sql(f"VALUES {values}").toDF("w", "first", "end", "to"))
    going = F.coalesce(F.col("way").isin([*(s * shards + to for s, to in moved), *(-1 - s for s in taken)]), F.lit(False))
    placed = _numbered(aimed.where(going), "way", "turn", buckets)
    placed = placed.join(steps, (F.col("way") == F.col("w")) & (F.col("turn") >= F.col("first")) & (F.col("turn") < F.col("end")), "left")
    placed = placed.withColumn("shard", F.coalesce("to", "shard")).select(rows.columns)
    return placed.unionByName(aimed.where(~going).select(rows.columns)).checkpoint(), sum(wanted.values()), sum(moved.values())


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs`` (``doc_id, text``).

    ``size`` is the text's length in bytes plus 8. Slots number a shard's documents from 0 without gaps.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")
    ).checkpoint()
    total = rows.count()
    buckets = -(-total // BUCKET_ROWS) or 1
    copied = rows.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_key", F.lit(True).alias("linked"))
    rows = _numbered(rows.withColumn("all", F.lit(0)), "all", "place", buckets).join(copied, "text_key", "left")
    shard = F.expr(f"place * {shards} DIV {max(total, 1)}").cast("int")
    rows = rows.withColumn("shard", shard).withColumn("linked", F.coalesce("linked", F.lit(False))).drop("place", "all").checkpoint()
    calm = 0
    for turn in range(rounds):
        rows, wanted, moved = _moved(rows, shards, total, buckets, turn, calm > 0)
        calm += moved * 20 <= wanted
        if not wanted or calm > CALM:
            break
    return _numbered(rows, "shard", "slot", buckets).select("doc_id", "size", "text_crc32", "shard", "slot")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training corpus dealt into 24 shards of equally many documents, copies in one shard for later deduplication."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
