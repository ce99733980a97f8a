"""Ranked lexical search: the best documents for each of many queries.

A document's score for a query is the sum, over the query's terms, of the term's
weight (rare terms weigh more) times a factor that grows with its occurrences in
the document and falls with the document's length. Scores are whole numbers, so
they don't depend on the order of summation.

A first pass over the documents counts documents, terms, and how many documents
hold each query term. In the second, every task indexes its documents a shard at a
time, with a list per query term sorted by gain, and searches the shard by NRA
(Fagin, Lotem and Naor, 2001): all lists of a query are read from the top, in
growing steps. What has been read gives each document's lower bound, and the next
gain of each list says how much could still come. Documents whose upper bound is
below the best found so far, in earlier shards too, are out. Reading goes on until
no document can enter the list any more and all that are on it, ties included, have
their final scores. Each task gives the best of each query, and these are merged.

Queries may be many: they are dealt into blocks of about ``BLOCK_TERMS`` terms,
and each block takes its two passes. Terms are runs of ASCII letters and digits and of
characters beyond ASCII, whatever the case of A-Z, known by 64-bit hashes.

Null, empty and termless documents are never found, and termless queries find
nothing. Query rows that share an id, or have none, are one query with the terms of
all. Documents with equal scores follow each other by id, those without an id last;
repeated documents are each listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import NOT_ALPHANUMERIC, Splitter, chunks, slices
from linkrank.operators.rank import top_n_per_group
from linkrank.sources.tables import read_table

BLOCK_TERMS = 1_000_000
#: A shard is searched when it has so many postings or documents.
SHARD_POSTINGS, SHARD_DOCUMENTS = 1 << 20, 1 << 14
#: Entries read from each list at first; each later step reads four times as deep.
FIRST_STEP = 32
NO_ID = np.iinfo(np.int64).max


@dataclass
class Postings:
    """Which known terms some documents hold: ``document`` and ``term`` are numbers, ``times`` the occurrences."""

    document: np.ndarray
    term: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def postings(column: pa.Array, known: np.ndarray) -> Iterator[Postings]:
    """The postings of a text column for the sorted term hashes ``known``, some texts at a time."""
    splitter = Splitter(NOT_ALPHANUMERIC, lower=True)
    for texts in chunks(column):
        words = splitter(texts)
        at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        is_known = known[at] == words.hash
        pairs, times = np.unique(words.rows[is_known] * len(known) + at[is_known], return_counts=True)
        yield Postings(pairs // len(known), pairs % len(known), times, words.counts)


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Query ids, the sorted hashes of all their terms, and each query's terms as places among these."""
    splitter = Splitter(NOT_ALPHANUMERIC, lower=True)
    names, terms = [], []

    def block():
        known = np.unique(np.concatenate(terms))
        return names, known, [np.searchsorted(known, t) for t in terms]

    # toLocalIterator fetches one partition of queries at a time; only a block's terms stay.
    rows = queries.select(F.col(key).alias("key"), F.col(text).alias("text")).orderBy("key").toLocalIterator()
    for name, same in groupby(rows, key=lambda row: row.key):
        found = [splitter(t).hash for row in same for t in chunks(pa.array([row.text], pa.string()))]
        names.append(name)
        terms.append(np.unique(np.concatenate(found)))
        if sum(map(len, terms)) >= BLOCK_TERMS:
            yield block()
            names, terms = [], []
    if sum(map(len, terms)):
        yield block()


def _corpus_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each of the terms ``known``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 2, np.int64)
        for batch in slices(batches):
            for found in postings(batch.column(0), shared.value):
                totals[:-2] += np.bincount(found.term, minlength=len(shared.value))
                totals[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(known) + 2, np.int64)
    totals[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """The weight of each term by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def gains(times: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What occurrences are worth in documents of these lengths; ``n_docs`` and ``n_terms`` give the average length."""
    measure = 10 + 90 * lengths * n_docs // n_terms
    return 1_000_000_000 * times // (1000 * times + 8 * measure)


class Shard:
    """An index of some documents: per term its documents and gains, the greatest gain first."""

    def __init__(self, found: Iterable[Postings], ids: np.ndarray, corpus: tuple[int, int], weight: np.ndarray):
        found = list(found)
        first = np.cumsum([0, *(len(f.lengths) for f in found)])
        document = np.concatenate([f.document + at for f, at in zip(found, first[:-1], strict=True)])
        term, times = np.concatenate([f.term for f in found]), np.concatenate([f.times for f in found])
        gain = weight[term] * gains(times, np.concatenate([f.lengths for f in found])[document], *corpus)
        order = np.lexsort((-gain, term))
        self.ids, self.document, self.gain = ids, document[order], gain[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weight) + 1))

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that belong to the ``k`` best or tie with them, if they score ``floor`` or more."""
        start, stop = self.starts[terms], self.starts[terms + 1]
        start, stop = start[stop > start], stop[stop > start]
        depth = FIRST_STEP
        while len(start):
            read = np.minimum(stop - start, depth)
            # What the next entry of each list would give, nothing at its end.
            still = np.where(start + read < stop, self.gain[np.minimum(start + read, len(self.gain) - 1)], 0)
            at = np.arange(read.sum()) + np.repeat(start - np.cumsum(read) + read, read)
            document, n = self.document[at], len(self.ids)
            # Sums of doubles are exact here: scores stay far below 2**53.
            lower = np.bincount(document, self.gain[at], n)
            upper = lower + still.sum() - np.bincount(document, np.repeat(still, read), n)
            enough = max(floor, np.partition(lower, n - k)[n - k] if n > k else 0)
            listed = np.flatnonzero((lower > 0) & (upper >= enough))
            if still.sum() < max(enough, 1) and np.array_equal(lower[listed], upper[listed]):
                return lower[listed].astype(np.int64), self.ids[listed]
            depth *= 4
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _searcher(shared, k: int, kind: pa.DataType):
    """Searches the documents of a task, shard by shard, for all queries of a block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, queries, corpus, weight = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in names]
        found, ids = [], []

        def search_shard() -> None:
            shard = Shard(found, np.concatenate(ids), corpus, weight)
            for i, terms in enumerate(queries):
                scores, documents = best[i]
                more = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                if len(more[0]):
                    scores, documents = np.concatenate([scores, more[0]]), np.concatenate([documents, more[1]])
                    order = np.lexsort((documents, -scores))[:k]
                    best[i] = scores[order], documents[order]
            found.clear()
            ids.clear()

        for batch in slices(batches):
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            found += postings(batch.column(1), known)
            if sum(len(f.term) for f in found) >= SHARD_POSTINGS or sum(map(len, ids)) >= SHARD_DOCUMENTS:
                search_shard()
        if found:
            search_shard()
        rows = np.repeat(np.arange(len(names)), [len(scores) for scores, _ in best])
        scores, documents = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, kind).take(pa.array(rows)), pa.array(documents, mask=documents == NO_ID), pa.array(scores)],
            names=["query_id", "doc_id", "score"],
        )

    return search


def search(docs: DataFrame, queries: DataFrame, key: str, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id, text``) for each query: ``query_id, rank, doc_id, score``."""
    spark, kind = docs.sparkSession, queries.schema[key].dataType
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = f"query_id {kind.simpleString()}, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for names, known, terms in _blocks(queries, key, text):
        n_docs, n_terms, holding = _corpus_counts(docs, known)
        if n_docs:
            shared = spark.sparkContext.broadcast((names, known, terms, (n_docs, n_terms), weights(n_docs, holding)))
            found = found.unionByName(docs.mapInArrow(_searcher(shared, k, _arrow_type(queries, key)), schema))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return top_n_per_group(found, "query_id", order, k, "rank").select("query_id", "rank", "doc_id", "score")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, to see what a model may have read about it."""
    items = read_table(spark, tables_dir, "benchmark")
    found = search(read_table(spark, tables_dir, "documents"), items, "item_id")
    return found.withColumnRenamed("query_id", "item_id")
