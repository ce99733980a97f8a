"""Removes passages of benchmark items from training documents.

The items' words form a generalised suffix automaton, whose states are sets of
word sequences that occur at the same places. Streaming a document through it
gives, at each word, the longest sequence ending there that occurs in an item.
Where that reaches ``window`` words, the last ``window`` of them are a hit; an
item of fewer words is a hit as a whole.

Benchmarks are test sets of known size, but no size is assumed: items are dealt
into blocks of about ``BLOCK_WORDS`` words, each with an automaton of its own
that is broadcast, and documents pass one block after the other.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
whatever the case of A-Z. Null, empty and wordless documents have no hits; null,
empty and wordless items have no windows. Repeated documents are each scanned;
repeated items, and items that share an id, count once. Items without an id are
found like others, but aren't named.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import packed, unpacked, without_spans
from linkrank.llm.words import NOT_ALPHANUMERIC, Splitter, chunks, slices
from linkrank.sources.tables import read_table

BLOCK_WORDS = 2_000_000


class SuffixAutomaton:
    """All word sequences of some items; a word is a number."""

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: State and length of each whole item shorter than the window.
        self.whole: dict[int, dict[int, set[str]]] = {}
        self.items: list[set[str]] = [set() for _ in self.next]
        for name, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                # The states of all suffixes that are a window long or longer hold this item.
                at = state
                while at > 0 and self.length[at] >= window and name not in self.items[at]:
                    self.items[at].add(name)
                    at = self.link[at]
            if len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(name)
        #: For each state, whole short items that end its sequences, longest first.
        self.short: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = sorted(self.whole.get(state, {}).items(), reverse=True)
            self.short[state] = (*((n, frozenset(names)) for n, names in own), *self.short[self.link[state]])
        self.shortest = min([window, *(len(words) for _, words in items)])

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            into = self.next[last][word]
            return into if self.length[into] == self.length[last] + 1 else self._split(last, word, into)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            into = self.next[at][word]
            self.link[new] = into if self.length[into] == self.length[at] + 1 else self._split(at, word, into)
        return new

    def _split(self, at: int, word: int, into: int) -> int:
        """Give the shorter sequences of state ``into`` a state of their own."""
        new = len(self.next)
        self.next.append(dict(self.next[into]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[into])
        self.link[into] = new
        while at >= 0 and self.next[at].get(word) == into:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of hit words as first and last + 1, and the items hit."""
        state = matched = 0
        runs: list[tuple[int, int]] = []
        names: set[str] = set()
        follow, link, length, window = self.next, self.link, self.length, self.window
        for i, word in enumerate(words):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word not in follow[state]:
                continue
            state = follow[state][word]
            matched += 1
            hit = 0
            if matched >= window:
                hit, at = window, state
                while length[link[at]] >= window:
                    at = link[at]
                names |= self.items[at]
            for size, whole in self.short[state]:
                if size <= matched:
                    hit = max(hit, size)
                    names |= whole
            if hit:
                first = i + 1 - hit
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, i + 1))
        return runs, names


def _blocks(items: DataFrame, window: int) -> Iterator[tuple[np.ndarray, SuffixAutomaton]]:
    """Automata of the items with the sorted hashes of their words; a word's number is its place there."""
    splitter = Splitter(NOT_ALPHANUMERIC, lower=True)
    held: list[tuple[str | None, np.ndarray]] = []

    def built() -> tuple[np.ndarray, SuffixAutomaton]:
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in held)]))
        return known, SuffixAutomaton([(name, np.searchsorted(known, h).tolist()) for name, h in held], window)

    # toLocalIterator fetches one partition of items at a time; only a block's words stay.
    for row in items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct().toLocalIterator():
        for texts in chunks(pa.array([row.text])):
            held.append((row.item_id, splitter(texts).hash))
        if sum(len(h) for _, h in held) >= BLOCK_WORDS:
            yield built()
            held = []
    if held:
        yield built()


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the passages of ``items`` (``item_id, text``) that each text holds.

    Added columns, replacing any so named: ``item_words`` (words of the text),
    ``item_spans`` (hit words as ``from, to, start, stop``: places among the words, then in the
    text's UTF-8 bytes) and ``item_ids`` (sorted as strings).
    """
    added = {
        "item_words": "long", "item_spans": "array<struct<from:long,to:long,start:long,stop:long>>", "item_ids": "array<string>",
    }
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{k} {v}" for k, v in added.items())])
    found = docs
    for k, (known, automaton) in enumerate([*_blocks(items, window)] or [(np.zeros(0, np.uint64), SuffixAutomaton([], window))]):
        found = found.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast((known, automaton)), kept, k > 0), schema)
    return found


def _scanner(shared, kept: list[str], again: bool):
    """Scans batches with one block of items, adding to what earlier blocks found if ``again``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = shared.value
        splitter = Splitter(NOT_ALPHANUMERIC, lower=True)
        for batch in slices(batches):
            counts, spans, names = [], [], []
            for texts in chunks(batch.column(kept.index("text"))):
                words = splitter(texts)
                at = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
                is_known = known[at] == words.hash if len(known) else np.zeros(len(at), bool)
                runs = _long_runs(is_known, words, automaton.shortest)
                for i in range(len(texts)):
                    counts.append(int(words.offsets[i + 1] - words.offsets[i]))
                    row_spans, row_names = [], set()
                    for first, to in runs.get(i, ()):
                        hits, items = automaton.scan(at[first:to].tolist())
                        row_names |= items
                        row_spans += [(first + a, first + b) for a, b in hits]
                    base, text_start = int(words.offsets[i]), int(texts.offsets[i])
                    spans.append([(a - base, b - base, int(words.start[a]) - text_start, int(words.stop[b - 1]) - text_start) for a, b in row_spans])
                    names.append(row_names - {None})
            if again:
                earlier = batch.column(len(kept) + 1).to_pylist(), batch.column(len(kept) + 2).to_pylist()
                spans = [_merged([*map(lambda s: tuple(s.values()), old), *new]) for old, new in zip(earlier[0], spans, strict=True)]
                names = [new | {*old} for old, new in zip(earlier[1], names, strict=True)]
            span = pa.struct([(f, pa.int64()) for f in ("from", "to", "start", "stop")])
            rows = [[dict(zip(("from", "to", "start", "stop"), s, strict=True)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(counts, pa.int64()), pa.array(rows, pa.list_(span)),
                 pa.array([sorted(n) for n in names], pa.list_(pa.string()))],
                names=[*kept, "item_words", "item_spans", "item_ids"],
            )

    return scan


def _long_runs(flags: np.ndarray, words, shortest: int) -> dict[int, list[tuple[int, int]]]:
    """Runs of at least ``shortest`` flagged words within each row; no hit reaches beyond one."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[words.offsets] = True
    inside = np.concatenate([[False], flags, [False]])
    first = np.flatnonzero(flags & (~inside[:-2] | edge[:-1]))
    to = np.flatnonzero(flags & (~inside[2:] | edge[1:])) + 1
    long = to - first >= shortest
    found: dict[int, list[tuple[int, int]]] = {}
    rows = np.searchsorted(words.offsets, first[long], "right") - 1
    for row, a, b in zip(rows.tolist(), first[long].tolist(), to[long].tolist(), strict=True):
        found.setdefault(row, []).append((a, b))
    return found


def _merged(spans: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Overlapping and adjoining spans joined."""
    out: list[tuple[int, ...]] = []
    for a, b, start, stop in sorted(spans):
        if out and a <= out[-1][1]:
            x = out.pop()
            a, start, b, stop = x[0], x[2], max(b, x[1]), max(stop, x[3])
        out.append((a, b, start, stop))
    return out


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut from the text.

    A document of whose words more than the share ``coverage`` is hit is dropped
    as a whole. A column ``n_chars`` is brought up to date. Others stay as they are.
    """
    apart = ["text", *(c for c in docs.columns if c == "n_chars")]
    found = find_items(packed(docs, *apart), items, window)
    hit = F.aggregate("item_spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    found = found.where(hit <= coverage * F.col("item_words"))

    cleaned = found.withColumn("text", F.when(F.size("item_spans") > 0, without_spans("text", "item_spans")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("item_spans") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return unpacked(cleaned, docs.columns, *apart)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words those cover."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("item_spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select(
        "doc_id",
        F.col("item_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
