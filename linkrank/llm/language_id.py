"""Tells a text's language with a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of the text; the
strongest response of each filter in a window goes to a softmax over the
languages. A text's languages are weighed over all its windows. Training is
plain gradient descent in numpy on about ``SAMPLE`` labelled texts a language;
scoring turns each filter into lookup tables, one per place, so a response is a
sum of table rows.

Texts without a letter, empty and null ones are ``und`` with score 0. With no
labelled text at all, every text is. Repeated documents get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import remainder
from linkrank.llm.words import Texts, chunks
from linkrank.sources.tables import read_table

UNKNOWN = "und"
SAMPLE = 1500
#: Filters are at most four bytes wide, the widest last.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
EPOCHS, BATCH, RATE = 12, 64, 0.01

#: What bytes the network tells apart: a to z whatever their case, all bytes beyond ASCII, and everything else as one.
_CLASS = np.zeros(256, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up, and how many windows each text has."""
    sizes = np.diff(texts.offsets)
    counts = -(-sizes // WINDOW)
    starts = np.concatenate([[0], np.cumsum(counts)]) * WINDOW
    flat = np.zeros(int(starts[-1]), np.uint8)
    flat[np.arange(len(texts.data)) + np.repeat(starts[:-1] - texts.offsets[:-1], sizes)] = _CLASS[texts.data]
    return flat.reshape(-1, WINDOW), counts


class ByteNetwork:
    def __init__(self, labels: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (width, CLASSES, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window and, for training, where it is."""
        pooled, places = [], []
        for table in self.filters:
            n = WINDOW - max(WIDTHS) + 1
            response = table[0][rows[:, :n]]
            for k in range(1, len(table)):
                response += table[k][rows[:, k : k + n]]
            places.append(response)
            pooled.append(response.max(axis=1))
        return np.concatenate(pooled, axis=1), places

    def compiled(self) -> "ByteNetwork":
        """Tables of what each pair of bytes adds to a response, in a filter's first two places and in its next two."""
        pair = lambda table, k: (table[k][:, None] + (table[k + 1] if len(table) > k + 1 else 0)).reshape(-1, FILTERS)
        blank = np.zeros((CLASSES, CLASSES, FILTERS), np.float32)
        self.first = np.concatenate([pair(f, 0) for f in self.filters], axis=1)
        self.next = np.concatenate([(blank + pair(f, 2).reshape(CLASSES, -1, FILTERS)).reshape(-1, FILTERS) for f in self.filters if len(f) > 2], axis=1)
        return self

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The languages' shares in each window; for a compiled network."""
        pairs = rows[:, :-1].astype(np.int64) * CLASSES + rows[:, 1:]
        n = WINDOW - max(WIDTHS) + 1
        response = self.first.take(pairs[:, :n], axis=0)
        response[:, :, -self.next.shape[1] :] += self.next.take(pairs[:, 2 : n + 2], axis=0)
        return self._softmax(np.tanh(response.max(axis=1)))

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        out = hidden @ self.weights + self.bias
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def train(self, rows: np.ndarray, labels: np.ndarray, seed: int = 1) -> None:
        """Adam on the cross-entropy; only the strongest place of a filter learns."""
        rng = np.random.default_rng(seed)
        parameters = [*self.filters, self.weights, self.bias]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        t = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for batch in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
                x, each = rows[batch], np.arange(len(batch))
                pooled, responses = self._pooled(x)
                hidden = np.tanh(pooled)
                error = self._softmax(hidden)
                error[each, labels[batch]] -= 1
                error /= len(batch)
                back = (error @ self.weights.T) * (1 - hidden**2)
                gradients = []
                for i, table in enumerate(self.filters):
                    gradient = np.zeros_like(table)
                    own, at = back[:, i * FILTERS : (i + 1) * FILTERS], responses[i].argmax(axis=1)
                    for k in range(len(table)):
                        np.add.at(gradient[k], (x[each[:, None], at + k], np.arange(FILTERS)), own)
                    gradients.append(gradient)
                gradients += [hidden.T @ error, error.sum(axis=0)]
                t += 1
                for p, g, m, v in zip(parameters, gradients, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)


def fit(docs: DataFrame) -> ByteNetwork | None:
    """A network of the languages in ``docs`` (``text, lang``)."""
    marked = docs.where("lang IS NOT NULL AND length(text) > 0")
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    counts = {r.lang: max(r.n, 1) for r in marked.groupBy("lang").agg(texts.alias("n")).orderBy("lang").collect()}
    if not counts:
        return None
    # A hash of the text draws a share of each language's different texts; copies come in together and then count once.
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, SAMPLE / n) * (1 << 40)))))
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    drawn = marked.where(order <= F.element_at(share, F.col("lang"))).withColumn("order", order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for texts in chunks(batch.column("text")):
                rows, counts = windows_of(texts)
                # One window from anywhere in the text, but not the filled-up last one if there is another.
                order = np.asarray(batch.column("order").slice(texts.first, len(texts)))
                starts = np.cumsum(counts) - counts
                some = np.flatnonzero(counts)
                at = starts[some] + order[some] // 7 % np.maximum(counts[some] - 1, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[texts.first + i] for i in some], pa.string()), pa.array([rows[i].tobytes() for i in at], pa.binary()), pa.array(order[some])],
                    names=["lang", "bytes", "order"],
                )

    drawn = drawn.select("lang", "text", "order").mapInArrow(cut, "lang string, bytes binary, order long")
    drawn = drawn.groupBy("lang", "order").agg(F.min("bytes").alias("bytes"))
    rows = drawn.orderBy("order", "bytes", "lang").limit(2 * SAMPLE * len(counts)).collect()
    network = ByteNetwork(list(counts))
    x = np.frombuffer(b"".join(r.bytes for r in rows), np.uint8).reshape(-1, WINDOW)
    network.train(x, np.array([network.labels.index(r.lang) for r in rows]))
    return network.compiled()


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``): the likeliest language and its share."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False))
            for texts in chunks(batch.column(1)):
                ids, n = batch.column(0).slice(texts.first, len(texts)), len(texts)
                known = letters[texts.first : texts.first + n]
                best, score = np.zeros(n, np.int64), np.zeros(n)
                if network:
                    rows, counts = windows_of(texts)
                    # A window weighs as much as it has letters.
                    parts = [network.probabilities(rows[i : i + 32]) * (rows[i : i + 32] > 0).sum(axis=1, keepdims=True) for i in range(0, len(rows), 32)]
                    total = np.zeros((len(rows) + 1, len(network.labels)))
                    np.cumsum(np.concatenate([*parts, total[:0]]), axis=0, out=total[1:])
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    total = total[ends[1:]] - total[ends[:-1]]
                    best = total.argmax(axis=1)
                    score = np.clip(total[np.arange(n), best] / np.maximum(total.sum(axis=1), 1e-9), 0, 1)
                names = [network.labels[b] if network and k else UNKNOWN for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text alone; a quarter of the labels is held out to measure how often that is right."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = fit(docs.where(remainder("doc_id", 4) != 2))
    return identify(docs, network).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
