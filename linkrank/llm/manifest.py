"""Merkle manifests of tables: one digest for a whole table, and a proof per row.

Every row has a digest, its leaf. The leaves of a group are put in order and
numbered; runs of ``arity`` of them are digested into a parent, and so on until
each group has one subroot. The subroots form a tree of their own, whose top is
the root. A row's proof is the digests of its siblings from leaf to root: with
it, anyone who trusts the root can check one row without the table.

A level is built by an equijoin of its nodes with themselves. Each node computes the
number of its first sibling: its own less its slot in the run (for pairs that is the
number XOR 1). The first of a run so meets its siblings and gives the parent. Each node
is shuffled once per level, and levels shrink by ``arity``. Rows travel as digests only.

Groups and values may be null; null groups come first. Rows that are equal in
group and order are put in order by their leaves, so repeated rows always give
the same root. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import packed, remainder, stored
from linkrank.sources.tables import read_table

ARITY = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in their ``part`` from 0, and ``total``, the rows of that part.

    Range partitioning sorts all rows without bringing a part to one task. Ids then
    count rows within each partition, and only the partitions' counts are summed up.
    """
    dealt = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("place", 33)
    counts = dealt.groupBy("part", task.alias("task")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("task")) - F.col("n")
    starts = counts.select(
        "part", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("part")).alias("total")
    )
    dealt = dealt.withColumn("task", task).join(stored(starts, "manifest-starts"), ["part", "task"])
    return dealt.withColumn("at", F.col("place") + F.col("shift")).drop("place", "shift", "task")


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``part, at, total, digest``), lowest first, each node with the digests of its ``run``."""
    levels = []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        slot, inner = F.col("at") % arity, nodes.where("total > 1")
        first = inner.where(slot == 0).select("part", "at", "total", F.col("digest").alias("own"))
        others = inner.where(slot > 0).select("part", (F.col("at") - slot).alias("at"), F.struct(slot.alias("slot"), "digest").alias("sibling"))
        # The join deals all nodes of a run to one task, so that they are gathered there, ``arity`` at most.
        runs = first.join(others, ["part", "at"], "left").groupBy("part", "at", "total", "own").agg(F.collect_list("sibling").alias("others"))
        parents = runs.select(
            "part",
            F.floor(F.col("at") / arity).alias("at"),
            F.ceil(F.col("total") / arity).alias("total"),
            F.concat(F.array("own"), F.array_sort("others")["digest"]).alias("run"),
        )
        nodes = stored(parents.withColumn("digest", digest(F.array_join("run", ""))), "manifest-level")
        levels.append(nodes)
        most = -(-most // arity)
    return levels


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``roots`` and ``proof``; ``tops`` has those of the topmost node of each ``part``."""
    slot = (F.col("at") % arity).cast("int")
    siblings = F.struct(
        F.array_join(F.slice("beside", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("beside", slot + 2, F.lit(arity)), "").alias("after"),
    )
    proven = None
    for level in [*reversed(levels), nodes]:
        found = level.where("total = 1").join(tops, "part")
        if proven is not None:
            parents = proven.select("part", F.col("at").alias("parent"), F.col("run").alias("beside"), "roots", "proof")
            below = level.where("total > 1").withColumn("parent", F.floor(F.col("at") / arity)).join(parents, ["part", "parent"])
            below = below.withColumn("proof", F.concat(F.array(siblings), "proof")).drop("parent", "beside")
            found = found.unionByName(below)
        proven = found
    return proven


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = ARITY) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, replacing any columns so named.

    ``proof`` holds, from the leaf up, the digests ``before`` and ``after`` the row's own node in each run.
    """
    columns = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    row = F.col("row")
    part = F.coalesce(F.concat(F.lit("="), row[group].cast("string")), F.lit("-"))  # "-" comes before "="
    leaves = packed(rows.select(*(F.col(f"`{c}`") for c in columns)))
    leaves = _numbered(leaves.select(part.alias("part"), row[order].alias("by"), row[leaf].alias("digest"), "row"), "by", "digest")
    levels = _levels(leaves, arity)

    topmost = reduce(DataFrame.union, (x.where("total = 1").select("part", "digest") for x in [leaves, *levels]))
    subroots = _numbered(topmost.select(F.lit("").alias("part"), F.col("part").alias("group"), "digest"), "group")
    upper = _levels(subroots, arity)
    root = [subroots, *upper][-1].where("total = 1")
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    tops = _with_proofs(subroots, upper, root.select("part", F.col("digest").alias("roots"), no_proof.alias("proof")), arity)
    tops = tops.select(F.col("group").alias("part"), F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"), "proof")
    tops = stored(tops, "manifest-tops")
    proven = _with_proofs(leaves, levels, tops, arity)
    return proven.select(*(row[c].alias(c) for c in columns), "roots.subroot", "roots.root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings in a proof."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its place in the manifest, and whether its proof still holds after an attempt to alter it.

    In about a third of the documents capital letters are made small, to show that
    the proofs notice. Such a document passes only if it had no capital letters.
    """
    docs = read_table(spark, tables_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(remainder("doc_id", 3) == 0, row_digest(*others, F.translate("text", UPPER, LOWER)))
    leaves = docs.select("doc_id", "lang", row_digest(*others, F.col("text")).alias("leaf"), altered.alias("altered"))
    proven = with_proofs(stored(leaves, "manifest-leaves"), "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    proven = proven.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
