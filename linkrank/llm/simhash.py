"""Near duplicates by SimHash fingerprints, without missing a pair.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of
the text's word shingles, so texts with much in common differ in few bits. Two
documents link if their fingerprints differ in at most ``RADIUS`` = 2 bits.

Such pairs are found by covering locality-sensitive hashing (Pagh, 2016). Seven
masks each keep 36 or 37 bits, and are made so that any two bits are both left
out of one of them: two linked fingerprints are equal under that mask and meet in
its table. Nothing is left to chance, and no pair is missed.

Only distinct fingerprints are compared, so copies cost nothing. A bucket of up
to ``CROWDED`` fingerprints is compared pair by pair. Fingerprints from larger
buckets, as a large family of near copies makes, name themselves and their 64
neighbours at one bit's distance instead. Two of them are within two bits exactly
if both name one fingerprint, so they are linked through it, and work grows with
their number and not with its square.

Texts without words (null, empty or blank) have the fingerprint zero and link
like any others. Rows with equal ids are each kept, and a row without an id takes
the class of what it links with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.tables import stored
from linkrank.llm.words import slices
from linkrank.operators.components import star_forest
from linkrank.sources.tables import read_table

RADIUS = 2
SEED = 42
CROWDED = 32
#: So many shingles of a long text are worked on at a time.
AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int) -> int:
    """The SimHash of a text's ``size``-word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()  # bytes know ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    span = min(size, len(words)) - 1
    spans = list(zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), AT_ONCE):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans[at : at + AT_ONCE]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, bits`` for each row of ``docs`` (``doc_id, text``): the fingerprint as a signed integer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, bits long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits; any ``radius`` bits are all left out of one of them.

    Each bit has a vector over {0, 1} of ``radius + 1`` places, and each such vector but
    zero gives a mask, which keeps the bits whose vectors have an odd overlap with it.
    Fewer vectors than places always have a common vector that overlaps them evenly.
    """
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << i for i in range(64) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def links(bits: DataFrame) -> DataFrame:
    """Links ``u < v`` that connect all distinct fingerprints (``bits``) at most ``RADIUS`` bits apart."""
    signed = np.array(covering_masks(), np.uint64).view(np.int64).tolist()
    kept = [F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)]
    entries = bits.select("bits", F.inline(F.array(*kept)))
    crowded = entries.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).drop("n")
    crowded = stored(crowded, "crowded-buckets")

    few = entries.join(crowded, ["table", "key"], "left_anti").groupBy("table", "key").agg(F.collect_list("bits").alias("all"))
    near = lambda v: (v > F.col("u")) & (F.bit_count(v.bitwiseXOR(F.col("u"))) <= RADIUS)
    pairs = few.where(F.size("all") > 1).select(F.explode("all").alias("u"), "all").select("u", F.explode(F.filter("all", near)).alias("v"))

    many = entries.join(crowded, ["table", "key"], "left_semi").select("bits").distinct()
    flips = [0, *np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)).view(np.int64).tolist()]
    named = many.select("bits", F.explode(F.array(*(F.col("bits").bitwiseXOR(F.lit(f)) for f in flips))).alias("centre"))
    met = named.groupBy("centre").agg(F.min("bits").alias("u"), F.collect_list("bits").alias("all"))  # 65 at most
    return pairs.unionByName(met.select("u", F.explode("all").alias("v")).where("u < v")).distinct()


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    found = stored(fingerprints(docs, size), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = star_forest(stored(links(distinct.select("bits")), "fingerprint-links"))
    rooted = distinct.join(roots.select(F.col("v").alias("bits"), F.col("u").alias("root")), "bits", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "bits"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.join(lowest, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its fingerprint and the class of near duplicates that this puts it in."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
