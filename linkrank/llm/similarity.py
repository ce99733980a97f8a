"""Exact Jaccard join of documents on their word shingles.

Two documents link when ``100 * |intersection| >= threshold * |union|`` of their
sets of ``size``-word shingles. The join reads an inverted index of shingles:

* Equal sets are one node, so copies are joined once however many there are.
* All sets are sorted in one global order, frequent shingles last. Linked sets
  share a shingle within their first ``n - ceil(t * n) + 1``, so only these
  prefixes are indexed, each entry with its position.
* An index list is sorted by set size and cut into blocks that only hold sets
  small enough to link with the block's first set, its leader. Sizes and
  positions bound the overlap of two sets from above; pairs, and with them all
  of a block that lies beyond a bound, are skipped before any set is read.
* First every set is compared with the leader of its block and with a few other
  sets of each list, so that pairs grow with the index and not with its square. A set that links with one
  of these takes over its answer to "which component", and sets with the same
  answer need no comparison with one another. Only sets of one list whose
  answers still differ are compared in a second pass.
* In that pass, the sets of a long list are described by how they differ from
  its hub, a set that many others link with. Two sets differ by what only one of
  their differences holds, so two that are further from the hub than a link
  reaches can only link if they share much of these differences. An index of the
  differences finds such pairs; the many that merely resemble the hub never meet.

What is left of the pairs is checked on fixed-rate parity sketches, which bound
the symmetric difference from below, and then on the whole sets. No bound drops
a linked pair, so the result is exact up to collisions of 64-bit hashes.

Documents without words (null, empty or blank) have an empty set and link with
nothing, not even with each other. Fewer than ``size`` words form one shingle.
Rows with equal ids are kept and compared like any others; a row without an id
takes the component of what it links with. Each input row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.llm.words import Splitter, chunks, mix, slices, windows
from linkrank.operators.components import star_forest
from linkrank.sources.tables import read_table

#: Shingles known as frequent: so many at most, whatever the corpus. They only shape the global order.
FREQUENT = 1 << 18
#: A shingle found so often in ``COUNTED`` shingles of one task counts towards the frequent ones.
OFTEN, COUNTED = 2, 1 << 21
#: Bits of the filter that picks the documents whose sets are compared.
FILTER_BITS = 1 << 23
#: A task remembers so many sets that it has indexed, to index copies once.
MET = 1 << 18
#: Parts into which the list of a frequent shingle is dealt.
PARTS = 32
#: Lists of more sets than this, with answers that differ, are compared by way of a hub.
LONG_LIST = 64
#: With so many sets met earlier in a list is each set compared besides its leader.
OTHERS = 1


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a text column with its sorted set of shingles."""
    splitter = Splitter(lower=True)
    for texts in chunks(column):
        words = splitter(texts)
        hashes, at = windows(words, size, short=True)
        ends = np.searchsorted(at, words.offsets)
        for i in range(len(texts)):
            yield texts.first + i, np.unique(hashes[ends[i] : ends[i + 1]])


def _frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles of the corpus, rarest first; a bounded list."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(sets: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = np.flatnonzero(counts >= OFTEN)
            often = often[np.argsort(-counts[often], kind="stable")[:FREQUENT]]
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        held, n = [], 0
        for batch in batches:
            for _, shingles in _shingle_sets(batch.column(0), size):
                held.append(shingles)
                n += len(shingles)
                if n >= COUNTED:
                    yield found(held)
                    held, n = [], 0
        if held:
            yield found(held)

    counts = docs.select("text").mapInArrow(count, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return top.toArrow()["shingle"].to_numpy()[::-1].copy().view(np.uint64)


def _prefix_length(n: int, threshold: int) -> int:
    return n - -(-threshold * n // 100) + 1


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of as many buckets as there are shingles, about, whether it holds an odd number of them."""
    bits = max(6, int(len(shingles) - 1).bit_length())
    counts = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & ((1 << bits) - 1), minlength=1 << bits)
    return np.packbits(counts & 1, bitorder="little").tobytes()


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a set; none for the empty set."""
    total = np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0]) if len(shingles) else None


def _index(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node`` per document.

    The first document that a task meets of a node also has the node's sketch,
    its prefix, and the position ``common_from`` at which frequent shingles begin.
    """
    order = _frequent_shingles(docs, size)
    by_value = np.argsort(order)
    shared = docs.sparkSession.sparkContext.broadcast((order[by_value], by_value))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        met: set[int] = set()
        for batch in slices(batches):
            rows = []
            for _, shingles in _shingle_sets(batch.column(2), size):
                n, node = len(shingles), _node(shingles)
                if not n or node in met:
                    rows.append((n, node, None, None, None))
                    continue
                if len(met) >= MET:
                    met.clear()
                met.add(node)
                common = np.zeros(n, bool)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    common = frequent[at] == shingles
                    last = shingles[common][np.argsort(rank[at[common]])]
                    ordered = np.concatenate([shingles[~common], last])
                else:
                    ordered = shingles
                prefix = ordered[: n - -(-threshold * n // 100) + 1].view(np.int64)
                rows.append((n, node, _sketch(shingles), prefix, n - int(common.sum())))
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64()
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            names = ["doc_id", "text_hash", "n_shingles", "node", "sketch", "prefix", "common_from"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, n_shingles long, node long, sketch binary, prefix array<long>, common_from long"
    return rows.mapInArrow(index, schema)


def _with_leaders(entries: DataFrame, threshold: int) -> DataFrame:
    """Index entries (``shingle, part, n, node, at``) with the leader of their block and sets met earlier in their list.

    Entries that are alone in an undivided list (``part`` 0) pair with nothing and are left out.
    The lists are streamed in order of size; no list is held as a whole.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((5, 0), np.int64)  # the entry before this batch, its leader, and whether it was given
        its_leader, given = np.zeros(3, np.int64), True
        for batch in batches:
            rows = np.concatenate([last, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
            fresh = np.ones(rows.shape[1], bool)  # the same set may come from several tasks
            fresh[1:] = ~same | (rows[3, 1:] != rows[3, :-1])
            rows = rows[:, fresh]
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
            give = rows[1] > 0
            give[1:] |= same
            give[:-1] |= same
            leaders = rows[2:5].copy()
            if last.shape[1]:
                leaders[:, 0] = its_leader
            for i in (np.flatnonzero(same) + 1).tolist():
                if threshold * rows[2, i] <= 100 * leaders[0, i - 1]:
                    leaders[:, i] = leaders[:, i - 1]
            end_given = bool(give[-1]) or (rows.shape[1] == 1 and given and last.shape[1] == 1)
            if last.shape[1] and given:
                give[0] = False
            # Some earlier entries of the list, others in each list that two sets share.
            each = np.arange(rows.shape[1])
            since = each - np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, each))
            beside = []
            for k in range(OTHERS):
                back = mix((rows[0] ^ rows[3]).view(np.uint64) + np.uint64(k)) % np.maximum(since, 1).astype(np.uint64) + np.uint64(1)
                beside += [*rows[2:5, np.where(since > 0, each - back.astype(np.int64), each)]]
            last, its_leader, given = rows[:, -1:], leaders[:, -1].copy(), end_given
            yield pa.RecordBatch.from_arrays([pa.array(c[give]) for c in (*rows, *leaders, *beside)], names=names)

    names = ["shingle", "part", "n", "node", "at", "leader_n", "leader", "leader_at"]
    names += [f"beside{k}{c}" for k in range(OTHERS) for c in ("_n", "", "_at")]
    dealt = entries.select(*names[:5]).repartition("shingle", "part").sortWithinPartitions("shingle", "part", "n", "node")
    return dealt.mapInArrow(lead, ", ".join(f"{c} long" for c in names))


def _may_link(n_u: str, at_u: str, n_v: str, at_v: str, threshold: int):
    """Whether sets that share a shingle at these positions can link, if it is the first one they share."""
    most = F.least(F.col(n_u) - F.col(at_u), F.col(n_v) - F.col(at_v))
    return (100 + threshold) * most >= threshold * (F.col(n_u) + F.col(n_v))


def _far_apart(threshold: int):
    """Whether two sketches prove that their sets can't link."""

    @F.arrow_udf("boolean")
    def far(a: pa.Array, n_a: pa.Array, b: pa.Array, n_b: pa.Array) -> pa.Array:
        out = []
        for x, n, y, m in zip(a.to_pylist(), n_a.to_pylist(), b.to_pylist(), n_b.to_pylist(), strict=True):
            if len(x) < len(y):
                x, y = y, x
            wide, narrow = int.from_bytes(x, "little"), int.from_bytes(y, "little")
            for half in (8 * len(x) >> k for k in range(1, (len(x) // len(y)).bit_length())):
                wide = (wide >> half) ^ (wide & ((1 << half) - 1))
            out.append((wide ^ narrow).bit_count() > n + m - 2 * -(-threshold * (n + m) // (100 + threshold)))
        return pa.array(out, pa.bool_())

    return far


def _sets(docs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the documents whose ``text_hash`` is in ``texts``, and of few others.

    The hashes set bits of a filter of fixed size, so no text is shuffled to
    find them. A full filter lets more documents through; it loses none.
    """
    spot = F.pmod("text_hash", F.lit(FILTER_BITS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(31))
    filled = texts.groupBy(F.shiftright(spot, 5).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bits = np.zeros(FILTER_BITS >> 5, np.int64)
    for row in filled.collect():
        bits[row.word] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column(0)) % FILTER_BITS
            batch = batch.filter(pa.array((shared.value[at >> 5] >> (at & 31)) & 1 == 1))
            for start in range(0, batch.num_rows, 200):
                found = [s for _, s in _shingle_sets(batch.column(1).slice(start, 200), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_node, found), pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    names=["node", "shingles"],
                )

    return docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sets, "node long, shingles array<long>")


def _whole_sets(ends: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the nodes in ``ends`` (``node, text_hash``, distinct)."""
    sets = _sets(docs, ends.select("text_hash"), size).join(ends.select("node"), "node", "left_semi")
    return stored(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Those of the candidate pairs (``u, v``) whose whole sets link, as ``u < v``."""
    side = lambda name: nodes.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "text_hash", "sketch")))
    pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    near = pairs.join(side("u"), "u").join(side("v"), "v")
    near = near.where(~_far_apart(threshold)("sketch_u", "n_u", "sketch_v", "n_v"))
    near = stored(near.select("u", "v", "text_hash_u", "text_hash_v"), "near-pairs")
    ends = near.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("text_hash_u").alias("text_hash")),
                                         F.struct(F.col("v").alias("node"), F.col("text_hash_v").alias("text_hash"))))).select("col.*").distinct()
    sets = _whole_sets(ends, docs, size)
    both = near.select("u", "v").join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
    both = both.join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= threshold * (F.size("a") + F.size("b") - shared)).select("u", "v")


def _differences(listed: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """How sets differ from their hubs: ``listed`` (``hub, node, n, root``, distinct) with ``hub_n, gap, apart, linked``.

    ``apart`` holds what only one of the two sets has, ``gap`` is its length, and ``linked`` tells whether the set links with the hub. Sets that differ from
    the hub by more shingles than they have are left out.
    """
    ends = listed.select("node").union(listed.select("hub")).distinct().join(nodes.select("node", "text_hash"), "node")
    sets = _whole_sets(ends, docs, size)
    both = listed.join(sets, "node").join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    apart = F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
    found = both.select(*listed.columns, F.size("of_hub").cast("long").alias("hub_n"), apart.alias("apart"))
    found = found.withColumn("gap", F.size("apart").cast("long")).where("gap <= n")
    linked = (100 + threshold) * F.col("gap") <= (100 - threshold) * (F.col("n") + F.col("hub_n"))
    return stored(found.withColumn("linked", linked), "differences")


def _alike_apart_from_hub(differences: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``u, v`` of sets with one hub that may link, though ``u`` doesn't link with the hub.

    Linked sets differ by at most ``(100 - t) / (100 + t)`` of their summed sizes. So they share
    the more of their differences from the hub the longer these are, and the first shingle that
    they share there has to leave room for that many.
    """
    far, near = 100 + threshold, 100 - threshold
    # Rare shingles come first: most sets lack what only the hub has, and share what only the hub lacks.
    own = ["hub", "node", "n", "hub_n", "root", "gap", "linked"]
    each = differences.select(*own, F.explode("apart").alias("shingle"))
    found = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("found"))
    by_rarity = F.sort_array(F.collect_list(F.struct("found", "shingle")))["shingle"]
    ordered = each.join(found, ["hub", "shingle"]).groupBy(*own).agg(by_rarity.alias("apart"))
    each = stored(ordered.select(*own, F.posexplode("apart").alias("at", "shingle")), "apart")
    each = each.withColumn("left", F.col("gap") - F.col("at"))
    # What u needs at least whatever v is, and v whatever u is, given that u doesn't link with the hub.
    apart = each.where(~F.col("linked") & (2 * far * F.col("left") >= far * F.col("gap") - near * (F.col("n") + F.col("hub_n"))))
    others = each.where(2 * far * F.col("left") > far * F.col("gap") + near * (F.col("hub_n") - F.col("n")))
    side = lambda df, name: df.select("hub", "shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "n", "root", "gap", "left")))
    sizes, gaps = F.col("n_u") + F.col("n_v"), F.col("gap_u") + F.col("gap_v")
    pairs = side(apart, "u").join(side(others, "v"), ["hub", "shingle"]).where(
        (F.col("root_u") != F.col("root_v")) & (2 * far * F.least("left_u", "left_v") >= far * gaps - near * sizes)
    )
    return pairs.select(F.col("node_u").alias("u"), F.col("node_v").alias("v"))


def _classified(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, root`` for each row of ``docs``: equal roots for what links connect, null for empty sets."""
    index = stored(_index(docs, size, threshold), "shingle-index")
    first = index.where(F.col("prefix").isNotNull())
    nodes = first.groupBy("node").agg(F.min(F.struct("text_hash", F.col("n_shingles").alias("n"), "sketch")).alias("x"))
    nodes = stored(nodes.select("node", "x.*"), "shingle-sets")
    entries = first.select("node", F.col("n_shingles").alias("n"), "common_from", F.posexplode("prefix").alias("at", "shingle"))
    entries = entries.withColumn("at", F.col("at").cast("long"))
    # Lists of frequent shingles are dealt out in parts, each with leaders of its own. Sets meet others in each list ...
    part = F.when(F.col("at") >= F.col("common_from"), 1 + F.pmod(F.xxhash64("node", "shingle"), F.lit(PARTS))).otherwise(F.lit(0).cast("long"))
    entries = stored(_with_leaders(entries.withColumn("part", part), threshold), "shingle-lists")
    # ... and these leaders are led by one of them in turn.
    heads = entries.where("part > 0 AND node = leader").withColumn("part", F.lit(0).cast("long"))
    led = entries.unionByName(_with_leaders(heads, threshold))
    other = lambda name: (
        led.where(_may_link("n", "at", f"{name}_n", f"{name}_at", threshold) & (F.col("node") != F.col(name)))
        .select(F.col(name).alias("u"), F.col("node").alias("v"))
    )
    tried = reduce(DataFrame.union, map(other, ["leader", *(f"beside{k}" for k in range(OTHERS))]))
    links = stored(_linked(tried, nodes, docs, size, threshold), "links")

    n_links = links.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    roots = star_forest(links).select(F.col("v").alias("node"), F.col("u").alias("root")).join(n_links, "node", "left")
    rooted = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    hub = F.max(F.struct(F.coalesce("n_links", F.lit(0)), "node"))["node"]
    open_lists = rooted.groupBy("shingle").agg(
        F.min("root").alias("a"), F.max("root").alias("b"), F.when(F.count(F.lit(1)) > LONG_LIST, hub).alias("hub")
    ).where("a <> b")
    rooted = rooted.join(open_lists.select("shingle", "hub"), "shingle")
    rooted = stored(rooted.select("shingle", "n", "node", "at", "leader", "root", "hub"), "open-lists")

    differences = _differences(rooted.where("hub IS NOT NULL").select("hub", "node", "n", "root").distinct(), nodes, docs, size, threshold)
    to_hubs = differences.where("linked AND hub <> node").select(F.least("hub", "node").alias("u"), F.greatest("hub", "node").alias("v"))
    # In short lists, and where a set has little in common with the hub, sets are compared one by one.
    placed = rooted.join(differences.select("hub", "node", "gap"), ["hub", "node"], "left")
    side = lambda df, name: df.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("n", "node", "at", "leader", "root", "gap")))
    crossing = side(placed.where("gap IS NULL"), "u").join(side(placed, "v"), "shingle").where(
        (F.col("root_u") != F.col("root_v"))
        & (F.col("gap_v").isNotNull() | (F.struct("n_u", "node_u") < F.struct("n_v", "node_v")))
        & (threshold * F.greatest("n_u", "n_v") <= 100 * F.least("n_u", "n_v"))
        & (F.col("node_u") != F.col("leader_v"))
        & (F.col("node_v") != F.col("leader_u"))
        & _may_link("n_u", "at_u", "n_v", "at_v", threshold)
    ).select(F.col("node_u").alias("u"), F.col("node_v").alias("v"))
    more = _linked(crossing.union(_alike_apart_from_hub(differences, threshold)), nodes, docs, size, threshold)
    roots = star_forest(links.unionByName(to_hubs).unionByName(more))

    rows = index.select("doc_id", "text_hash", "n_shingles", "node")
    rooted = rows.where("node IS NOT NULL").join(roots.select(F.col("v").alias("node"), F.col("u").alias("root")), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    return rooted.unionByName(rows.where("node IS NULL").withColumn("root", F.col("node"))).drop("node")


def similar_documents(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    rows = _classified(docs, size, threshold)
    rooted, empty = rows.where("root IS NOT NULL"), rows.where("root IS NULL")
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(lowest, "root").select("doc_id", "n_shingles", "component_id").unionByName(
        empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def one_of_each_class(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one row of each class of similar documents, that with the smallest id; rows without words all stay."""
    rows = stored(_classified(docs, size, threshold), "classes")
    alike = rows.where("root IS NOT NULL").groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    first = alike.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "n")).alias("x")).select("x.doc_id", "x.text_hash", "x.n")
    kept = first.unionByName(rows.where("root IS NULL").select("doc_id", "text_hash").distinct().withColumn("n", F.lit(1).cast("long")))
    kept = kept.select(F.struct("doc_id", "text_hash").alias("kept"), "n")
    own = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))
    pick = lambda keys: docs.join(keys.hint("shuffle_hash"), own.eqNullSafe(F.col("kept")), "left_semi")
    repeated = pick(kept.where("n > 1")).dropDuplicates(["doc_id", "text"])
    return pick(kept.where("n = 1")).unionByName(repeated)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its class of near duplicates: at most one document of a class belongs in a training set."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
