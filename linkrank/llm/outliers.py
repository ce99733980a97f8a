"""Quality rules and an isolation forest on their statistics.

Fixed rules reject texts that are too short or mostly repeat themselves. An
isolation forest looks at the same statistics together: random splits part an
odd document from the rest after few steps, so a short average path marks it.
Each tree places its splits by a few random documents, as the method has it. How many
documents lie behind them is counted over all, and how short a path is too short is
calibrated on all documents labelled good and bad. Documents are then scored one by one, without any shuffle.

A null or empty text has no words and fails the rules. Without documents of
both labels the forest rejects nothing. Repeated documents are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.statistics import text_statistics
from linkrank.llm.tables import packed, stored
from linkrank.llm.words import slices
from linkrank.sources.tables import read_table

#: Trees, and documents by which each places its splits.
TREES, TREE_ROWS = 100, 256
#: Scores that are tried as threshold.
TRIED = np.linspace(0, 1, 501)
#: Gain in accuracy that the threshold gives up to keep more documents.
SLACK = 0.01
MIN_WORDS, MOST_REPEATED = 50, 0.5
#: Average length of words in good text, and rates that good text may have.
USUAL_LENGTH = 3, 10
USUAL = {"symbols": 0.1, "dup_lines": 0.3, "repeat_words": 0.3}
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' statistics as rates, which don't depend on a text's length.

    A header or footer line that returns is odd but harmless, and languages differ in
    the length of words, so all of them count from where they leave what is usual in good text.
    """
    words = np.maximum(counts["n_words"], 1)
    length, (shortest, longest) = counts["word_chars"] / words, USUAL_LENGTH
    return np.stack([
        np.maximum(np.maximum(shortest - length, length - longest), 0),
        np.maximum(counts["n_symbols"] / words - USUAL["symbols"], 0),
        np.maximum(counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1) - USUAL["dup_lines"], 0),
        np.maximum(counts["n_repeat_words"] / words - USUAL["repeat_words"], 0),
    ], axis=1)


def _expected_path(n: np.ndarray | int) -> np.ndarray:
    """Average path length to a row in a random tree over ``n`` rows, which may be a fraction."""
    n = np.asarray(n, float)
    many = np.maximum(n, 3)
    long = 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many
    return np.where(n < 3, np.interp(n, [1, 2, 3], [0, 1, long.min()]), long)


@dataclass
class IsolationForest:
    """Trees in arrays: node ``i`` of a tree sends a row to ``2 i + 1`` if its feature is below the split, else to ``2 i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray  # at a leaf: path length with what a full tree would add; else -1
    size: int  # rows that each tree was grown from

    @classmethod
    def grown(cls, rows: np.ndarray, seed: int = 1) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        shape = (TREES, 2 ** (depth + 1) - 1)
        feature, split, path = np.zeros(shape, np.int64), np.zeros(shape), np.full(shape, -1.0)
        for tree in range(TREES):
            held = {0: rows[rng.choice(len(rows), size, replace=False)]}
            for node in range(shape[1]):
                if node not in held:
                    continue
                own, level = held.pop(node), int(np.log2(node + 1))
                low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(rows.shape[1]),) * 2
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    path[tree, node] = level + _expected_path(len(own))
                    continue
                k = rng.choice(varied)
                feature[tree, node], split[tree, node] = k, rng.uniform(low[k], high[k])
                left = own[:, k] < split[tree, node]
                held[2 * node + 1], held[2 * node + 2] = own[left], own[~left]
        return cls(feature, split, path, size)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaves that rows end in."""
        each = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := path[node] < 0).any():
                below = rows[each, feature[node]] < split[node]
                node = np.where(inner, 2 * node + 2 - below, node)
            yield node

    def weighed(self, counts: np.ndarray) -> "IsolationForest":
        """The forest with paths by how many of all rows end in each leaf (``counts``, shaped like ``path``)."""
        level = np.floor(np.log2(np.arange(self.path.shape[1]) + 1))
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return replace(self, path=np.where(self.path < 0, -1.0, level + _expected_path(self.size * share)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1: the higher, the sooner random splits part a row from the others."""
        total = np.zeros(len(rows))
        for path, node in zip(self.path, self.leaves(rows), strict=True):
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(float(_expected_path(self.size)), 1e-9))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of the texts that pass the rules."""
    for batch in slices(batches):
        counts = text_statistics(batch.column("text"))
        ok = passes(counts)
        values = pa.array(list(rule_features(counts)[ok]), pa.list_(pa.float64()))
        kept = [batch.column(c).filter(pa.array(ok)) for c in ("doc_id", "place")]
        yield pa.RecordBatch.from_arrays([*kept, values], names=["doc_id", "place", "features"])


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(features.to_pylist(), float).reshape(-1, len(USUAL) + 1)


def passes(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The fixed rules: long enough, and not mostly repetition."""
    return (counts["n_words"] >= MIN_WORDS) & (100 * counts["n_repeat_words"] <= round(100 * MOST_REPEATED) * counts["n_words"])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """A forest of ``docs``, and the score beyond which it rejects, set by ``labels`` (``doc_id, quality``).

    Only where trees split follows from random documents; all documents and labels are counted.
    """
    # Copies of one text count as often as they occur.
    rows = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)).alias("place"), "text")
    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(_features, f"doc_id {ids}, place long, features array<double>"), "rule-features")
    drawn = _matrix(rows.orderBy("place", "features").select("features").limit(TREES * TREE_ROWS).toArrow()["features"])
    if len(drawn) < 2:
        return None, 1.0
    forest = _weighed(IsolationForest.grown(drawn), rows)
    label = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    return forest, _threshold(forest, rows.join(label, "doc_id"))


def _weighed(forest: IsolationForest, rows: DataFrame) -> IsolationForest:
    """``forest`` with its leaves weighed by all ``rows`` (``features``)."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.path.shape, np.int64)
        for batch in batches:
            for tree, node in enumerate(shared.value.leaves(_matrix(batch.column(0)))):
                total[tree] += np.bincount(node, minlength=total.shape[1])
        leaf = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(total.ravel()[leaf])], names=["leaf", "n"])

    found = rows.select("features").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(forest.path.size)
    counts[found["leaf"].to_numpy()] = found["n"].to_numpy()
    return forest.weighed(counts.reshape(forest.path.shape))


def _threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    """The highest score to keep at which the share of good texts kept exceeds that of bad ones by most, less ``SLACK``.

    All of ``labelled`` (``quality, features``) count.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(TRIED, shared.value.score(_matrix(batch.column(1))), "left")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at)], names=["quality", "at"])

    placed = labelled.select("quality", "features").mapInArrow(place, "quality int, at long")
    kept = np.zeros((2, len(TRIED) + 1))
    for row in placed.groupBy("quality", "at").count().collect():  # two rows for each score tried at most
        kept[row.quality, row.at] = row["count"]
    kept = kept.cumsum(axis=1)
    if not kept[:, -1].all():
        return 1.0
    bad, good = kept[:, :-1] / kept[:, -1:]
    gain = good - bad
    return float(TRIED[gain >= gain.max() - SLACK].max()) if gain.max() > SLACK else 1.0


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the rules' statistics, ``base_failed``, the forest's ``anomaly`` score and ``kept``; columns so named are replaced."""
    forest, most = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    added = {**dict.fromkeys(COLUMNS, "long"), "base_failed": "boolean", "anomaly": "double", "kept": "boolean"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_statistics(batch.column("text"))
            ok = passes(counts)
            score = shared.value.score(rule_features(counts)) if shared.value else np.zeros(len(ok))
            new = [*(counts[c] for c in COLUMNS), ~ok, score, ok & (score <= most)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], names=["row", "text", *added])

    rows = packed(docs, "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, " + ", ".join(f"{k} {v}" for k, v in added.items())
    judged = rows.mapInArrow(run, schema)
    kept = [c for c in docs.columns if c.lower() not in added]
    return judged.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept), *added)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep for training, with the statistics that decided it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = judge(docs, read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", *COLUMNS, "base_failed", "kept", "anomaly")
