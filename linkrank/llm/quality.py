"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

The log-odds of a good text are a sum of one lookup table per feature and of one
small grid per pair of features that interact most. The tables are learned by
cyclic boosting: in turn, each feature gets a shallow tree over its bins, fitted
to what all tables so far leave unexplained and added at a small rate. Scoring
finds each feature's bin and adds up table entries.

Features come from the text alone, so any text has a score: null and empty texts
share that of no words. The model is fitted on at most ``SAMPLE`` labelled
documents per label. With labels of one kind only, or none, all texts score the
share of good labels (one half without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.statistics import text_statistics
from linkrank.llm.tables import packed, remainder, unpacked
from linkrank.llm.words import slices
from linkrank.sources.tables import read_table

SAMPLE = 10_000
FEATURES = 11
BINS, PAIR_BINS, PAIRS = 32, 6, 5
ROUNDS, PAIR_ROUNDS, RATE, LEAVES = 150, 60, 0.1, 3
#: A text is good if its score reaches this.
GOOD = 0.3


def features(column: pa.Array) -> np.ndarray:
    """Rates that describe each text, whatever its length, and the logarithm of its length."""
    n = text_statistics(column)
    words, characters = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.stack([
        np.log1p(n["n_words"]),
        n["word_chars"] / words,
        n["n_symbols"] / words,
        n["n_upper"] / characters,
        n["n_digits"] / characters,
        n["n_stops"] / words,
        n["n_marks"] / words,
        n["n_commas"] / words,
        n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
        n["n_repeat_words"] / words,
        n["n_distinct"] / words,
    ], axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a tree over ordered bins: the best cuts, one after the other, then a Newton step in each leaf."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        found = [
            (float(best[k]), a + 1 + int(k))
            for a, b in zip(cuts, cuts[1:], strict=False)
            if b - a > 1
            for best in [gain(a, np.arange(a + 1, b)) + gain(np.arange(a + 1, b), b) - gain(a, b)]
            for k in [best.argmax()]
        ]
        if not found or max(found)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(found)[1]])
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:], strict=False):
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return values


@dataclass
class AdditiveModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fitted(cls, x: np.ndarray, y: np.ndarray) -> "AdditiveModel":
        mean = (y.sum() + 0.5) / (len(y) + 1.0)
        model = cls(float(np.log(mean / (1 - mean))))
        if len(np.unique(y)) < 2:
            return model
        cut = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
        model.edges = [cut(c, BINS) for c in x.T]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T, strict=True)]
        total = np.full(len(y), model.base)

        def step(at: np.ndarray, table: np.ndarray, leaves) -> None:
            p = 1 / (1 + np.exp(-total))
            sums = (np.bincount(at, v, len(table)) for v in (y - p, p * (1 - p)))
            change = RATE * leaves(*sums)
            table += change
            np.add(total, change[at], out=total)

        for _ in range(ROUNDS):
            for at, table in zip(bins, model.tables, strict=True):
                step(at, table, lambda g, h: _tree(g, h, LEAVES))

        model.pair_edges = [cut(c, PAIR_BINS) for c in x.T]
        bins = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, x.T, strict=True)]
        p, found = 1 / (1 + np.exp(-total)), []
        for i in range(len(bins)):
            for j in range(i):
                at = bins[i] * PAIR_BINS + bins[j]
                g, h = np.bincount(at, y - p, PAIR_BINS**2), np.bincount(at, p * (1 - p), PAIR_BINS**2)
                found.append((float((g**2 / (h + 1.0)).sum()), i, j))
        for _, i, j in sorted(found, reverse=True)[:PAIRS]:
            model.pairs.append((i, j, np.zeros(PAIR_BINS**2)))
        for _ in range(PAIR_ROUNDS):
            for i, j, table in model.pairs:
                step(bins[i] * PAIR_BINS + bins[j], table, lambda g, h: g / (h + 5.0))
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for edges, table, column in zip(self.edges, self.tables, x.T, strict=False):
            total += table[np.searchsorted(edges, column, "right")]
        if self.pairs:
            bins = [np.searchsorted(e, c, "right") for e, c in zip(self.pair_edges, x.T, strict=True)]
            for i, j, table in self.pairs:
                total += table[bins[i] * PAIR_BINS + bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """A model of ``labels`` (``doc_id, quality``); a document with both labels counts as bad."""
    label = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    some = [label.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(SAMPLE) for q in (0, 1)]
    marked = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), values], names=["quality", "features"])

    rows = marked.select("quality", "text").mapInArrow(run, "quality int, features array<double>").orderBy("quality", "features").collect()
    x = np.array([r.features for r in rows]).reshape(-1, FEATURES)
    y = np.array([r.quality for r in rows], float)
    model = AdditiveModel.fitted(x, y)
    if 0 < y.sum() < len(y):
        # Labels are good as often as among all labelled documents, not as in the sample.
        n = {r.quality: r["count"] for r in label.groupBy("quality").count().collect()}
        model.base += float(np.log(n[1] / n[0]) - np.log(y.sum() / (len(y) - y.sum())))
    return model


def score(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with each text's chance of being good in column ``name``, in place of any so named."""
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    rows = packed(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=["row", "text", "score"])

    scored = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, score double")
    return unpacked(scored.withColumn("row", F.col("row").withField(name, F.col("score"))), [*kept, name], "text")


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model that has not seen the labels of a fifth of them.

    Comparing the scores of the documents held out with their labels shows how far to trust the rest.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0)
    return score(docs, fit(docs, labels)).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
