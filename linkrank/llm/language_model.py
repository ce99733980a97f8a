"""Scores texts with an n-gram model held as a weighted backoff automaton.

Each n-gram is a state. An arc to the next word carries that word's smoothed
log-probability; where a state has no arc, its failure arc leads to the state of
the shorter history and adds a backoff weight.

The model grows with the corpus: every word of every training document is counted,
and every n-gram that occurs ``LEAST`` times or more. Those that make up a fixed
share of all tokens are kept in an automaton that has a bounded number of entries
whatever the corpus, and is broadcast. One left-to-right traversal of a text carries
the state along and adds up what it passes. All others stay a distributed table. As
scores are sums, an n-gram there needs a single number: by how much it changes the
score of a text that holds it. The table is joined with what texts hold.

Texts hold many times more n-grams than they take space, so n-grams are counted and
looked up in ``TURNS`` turns. Each reads all texts and shuffles its share of their
n-grams, as arrays, and frees that disk space before the next one begins.

Words are runs of non-space characters, ignoring the case of A-Z, and each text
ends with an end mark, which counts as a word; null and empty texts have nothing
else. Repeated documents are counted and scored each time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import remainder
from linkrank.llm.words import chunks, mix
from linkrank.session import kept_table, scratch_table
from linkrank.sources.tables import read_table

#: Occurrences from which on an n-gram is part of the model.
LEAST = 2
#: A word is in the automaton from this share of all tokens on, an n-gram from that.
WORD_SHARE, NGRAM_SHARE = 1e-6, 1e-5
DISCOUNT = 0.5
END = np.uint64(1)
#: Tokens that a task works on at a time.
TOKENS = 1 << 19
#: Words of a text that are walked along in one go.
RUN = 64
#: Turns in which n-grams are counted and looked up, a power of two.
TURNS = 4
#: N-grams that meet in one group, about.
GROUP = 1 << 19
#: The same where n-grams are looked up. Each text gets an answer from every group, so these are larger.
LOOKUP_GROUP = 1 << 21
#: What an n-gram is needed for in a turn: its first word, its second word or both are of the turn's share.
FIRST, SECOND = 1, 2


#: Masks for the first 0 to 8 bytes of an integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SIZE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin in bytes that end with a space, and their hashes, which are made of eight bytes at a time."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))  # smaller bytes wrap around
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, size = edges[::2], edges[1::2] - edges[::2]
    lower = np.zeros(len(data) + 8, np.uint8)
    lower[: len(data)] = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    eight = np.ndarray(len(data) + 1, np.uint64, lower, strides=(1,))
    hashes = mix((eight[start] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _SIZE)
    longer = np.flatnonzero(size > 8)
    if len(longer):
        more = (size[longer] - 1) // 8
        first = np.cumsum(more) - more
        nth = np.arange(more.sum()) - np.repeat(first, more) + 1
        left = np.repeat(size[longer], more) - 8 * nth
        parts = eight[np.repeat(start[longer], more) + 8 * nth] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[longer] = mix(hashes[longer] + np.add.reduceat(mix(parts + mix(nth.astype(np.uint64))), first))
    return start, hashes


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of some rows, each row's followed by an end mark: first row, hashes, offsets."""
    first, held, counts = 0, [], []
    # A word of its own after each text keeps texts apart and becomes the end mark.
    mark, nothing = (pa.scalar(x, pa.large_string()) for x in (" . ", ""))
    for texts in chunks(pc.binary_join_element_wise(column.cast(pa.large_string()).fill_null(""), mark, nothing)):
        start, hashes = _hashes(texts.data)
        ends = np.searchsorted(start, texts.offsets[1:] - 2)
        hashes[ends] = END
        held.append(hashes)
        counts.append(np.diff(ends, prepend=-1))
        if sum(map(len, held)) >= TOKENS:
            yield first, np.concatenate(held), np.concatenate([[0], *counts]).cumsum()
            first, held, counts = texts.first + len(texts), [], []
    if held:
        yield first, np.concatenate(held), np.concatenate([[0], *counts]).cumsum()


def joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hashes of n-grams by those of their first and of their last n - 1 words."""
    return mix(mix(prefix) + suffix)


def _ngrams(hashes: np.ndarray, offsets: np.ndarray, order: int, mine: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For 2 to ``order`` words: n, places of last words, hashes of prefixes, suffixes and whole n-grams.

    Of the n-grams of three words or more that no longer one is made of, only those whose second word is ``mine`` are given;
    of those one word shorter, only the ones that they are made of, whose first or second word is ``mine``.
    """
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    for n in range(2, order + 1):
        whole = place >= n - 1
        if n == order > 2:
            whole[n - 2 :] &= mine[: len(mine) - n + 2]
        elif n == order - 1:
            whole[n - 1 :] &= mine[: len(mine) - n + 1] | mine[1 : len(mine) - n + 2]
        at = np.flatnonzero(whole)
        prefix, suffix = hashes.take(at - 1), hashes.take(at)
        keys = joined(prefix, suffix)
        yield n, at, prefix, suffix, keys
        if n < order:
            hashes = hashes.copy()
            hashes[at] = keys


def _places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes are among sorted ones, and whether they are there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    last = len(sorted_keys) - 1
    if len(keys) < len(sorted_keys):
        at = np.minimum(np.searchsorted(sorted_keys, keys), last)
        return at, sorted_keys[at] == keys
    # Hashes are spread evenly, so their first bits tell where to look, up to a few places.
    bits = len(sorted_keys).bit_length() + 1
    shift = np.uint64(64 - bits)
    begin = np.minimum(np.searchsorted(sorted_keys, np.arange(1 << bits, dtype=np.uint64) << shift), last)
    at = begin[(keys >> shift).view(np.int64)]
    there = sorted_keys[at]
    found, going = there == keys, np.flatnonzero((there < keys) & (at < last))
    while len(going):
        at[going] += 1
        to, wanted = at[going], keys[going]
        there = sorted_keys[to]
        found[going] = there == wanted
        going = going[(there < wanted) & (to < last)]
    return at, found


@dataclass
class Automaton:
    """State 0 is the empty history. The last word number stands for all words outside ``words``."""

    words: np.ndarray  # sorted hashes
    word_score: np.ndarray
    word_state: np.ndarray
    word_backoff: np.ndarray  # of words that have no state
    key: np.ndarray  # each state's n-gram
    depth: np.ndarray
    fail: np.ndarray
    backoff: np.ndarray
    arcs: np.ndarray  # sorted: state * len(word_score) + word
    arc_score: np.ndarray
    arc_state: np.ndarray
    ngrams: np.ndarray  # sorted hashes of all n-grams that are arcs
    last: np.ndarray  # their last words

    @classmethod
    def of_words(cls, words: np.ndarray, counts: np.ndarray, backoff: np.ndarray, tokens: int, distinct: int) -> "Automaton":
        order = np.argsort(words)
        words, counts, backoff = words[order], counts[order], np.append(backoff[order], 0.0)
        score = np.append(np.log10((counts + 1) / (tokens + distinct + 1)), 0.0)
        frequent = np.append((counts >= NGRAM_SHARE * tokens) & (words != END), False)
        state = np.where(frequent, np.cumsum(frequent), 0)
        n = int(frequent.sum()) + 1
        key = np.append(np.zeros(1, np.uint64), words[frequent[:-1]])
        none = np.zeros(0, np.int64)
        return cls(
            words, score, state, np.where(frequent, 0, backoff), key, np.minimum(np.arange(n), 1), np.zeros(n, np.int64),
            np.append(0, backoff[frequent]), none, np.zeros(0), none, none.view(np.uint64), none,
        )

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at, found = _places(self.words, hashes)
        return np.where(found, at, len(self.words))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word after its state, and the states that follow."""
        score, following = self.word_score[word], self.word_state[word]
        going = np.flatnonzero(state) if len(self.arcs) else state[:0]
        at = state[going]
        while len(going):
            arc = at * len(self.word_score) + word[going]
            i = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[i] == arc
            hit, to = going[found], i[found]
            score[hit] += self.arc_score[to] - self.word_score[word[hit]]
            following[hit] = self.arc_state[to]
            missed = ~found
            going, at = going[missed], at[missed]
            score[going] += self.backoff[at]
            at = self.fail[at]
            going, at = going[at > 0], at[at > 0]
        return score, following

    def traverse(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The score of every word after those before it in its text.

        Texts are walked along in runs of ``RUN`` words, all at once. A state knows no more than the
        last few words, so a run within a text finds its state by starting that many words early.
        """
        early, runs = int(self.depth.max()), -(-np.diff(offsets) // RUN)
        nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = np.repeat(offsets[:-1], runs) + nth * RUN
        stop = np.minimum(begin + RUN, np.repeat(offsets[1:], runs))
        start = np.where(nth > 0, begin - early, begin)
        by = np.argsort(start - stop, kind="stable")
        start, begin, counts = start[by], begin[by], (stop - start)[by]
        state, scores = np.zeros(len(by), np.int64), np.empty(len(words))
        left = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
        for t, n in enumerate(left.tolist()):
            at = start[:n] + t
            found, state = self.step(state[:n], words[at])
            own = at >= begin[:n] if t < early else slice(None)
            scores[at[own]] = found[own]
        return scores

    def extend(self, prefix: np.ndarray, suffix: np.ndarray, score: np.ndarray, backoff: np.ndarray, last: bool) -> None:
        """Add arcs for n-grams one word longer than those so far; each becomes a state unless ``last``."""
        if not len(prefix):
            return
        order = np.argsort(self.key)
        state = order[_places(self.key[order], prefix)[0]]
        at, found = _places(self.key[order], suffix)
        shorter = np.where(found, order[at], 0)  # no state ends with an end mark
        word = self.last[_places(self.ngrams, suffix)[0]] if len(self.ngrams) else self.numbers(suffix)
        ngrams, n = joined(prefix, suffix), len(self.depth)
        following = shorter
        if not last:
            goes_on = self.words[word] != END
            following = np.where(goes_on, n - 1 + np.cumsum(goes_on), 0)
            self.key, self.depth = np.append(self.key, ngrams[goes_on]), np.append(self.depth, self.depth[state[goes_on]] + 1)
            self.fail, self.backoff = np.append(self.fail, shorter[goes_on]), np.append(self.backoff, backoff[goes_on])
        arcs = np.append(self.arcs, state * len(self.word_score) + word)
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        self.arc_score = np.append(self.arc_score, score)[order]
        self.arc_state = np.append(self.arc_state, following)[order]
        ngrams, word = np.append(self.ngrams, ngrams), np.append(self.last, word)
        order = np.argsort(ngrams)
        self.ngrams, self.last = ngrams[order], word[order]


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in _tokens(batch.column(0)):
                values, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _bits(tokens: int, order: int, group: int) -> int:
    """Into how many groups (as a power of two) the n-grams of a turn are dealt."""
    return max(2, int(tokens * order / TURNS / group).bit_length())


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values that hold the parts of an array between ``cuts``."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))])


def _turn() -> Column:
    """The turn that a word (``key``) belongs to."""
    return F.col("key").bitwiseAND(F.lit(TURNS - 1)).cast("int").alias("turn")


def _ngram_counts(docs: DataFrame, order: int, turn: int, bits: int) -> DataFrame:
    """``size, role, prefix, suffix, n, key``: n-grams of 2 to ``order`` words that occur ``LEAST`` times or more and are needed in this turn.

    A turn has a share of all words. The longer n-grams whose second word is among them are worked out in it, which takes
    the n-grams without their first and without their last word; so do pairs whose first word is.
    """
    share, names = np.uint64(TURNS - 1), ["part", "size", "role", "prefix", "suffix", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets in _tokens(batch.column(0)):
                mine = (hashes & share) == turn
                for size, at, prefix, suffix, keys in _ngrams(hashes, offsets, order, mine):
                    role = mine[at - size + 2] * np.int8(SECOND)
                    if size < order or size == 2:
                        role += mine[at - size + 1] * np.int8(FIRST)
                    for kind in (FIRST, SECOND, FIRST | SECOND):
                        chosen = np.flatnonzero(role == kind)
                        if not len(chosen):
                            continue
                        chosen = chosen[np.argsort(keys[chosen])]
                        values = keys[chosen]
                        start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
                        first, n = chosen[start], np.diff(np.append(start, len(values)))
                        parts = (values[start] >> np.uint64(64 - bits)).astype(np.int32)
                        cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
                        same = (pa.array(np.full(len(cuts) - 1, x, np.int32)) for x in (size, kind))
                        arrays = (_packed(x, cuts) for x in (prefix[first], suffix[first], n.astype(np.int32)))
                        found = [pa.array(parts[cuts[:-1]]), *same, *(x.cast(pa.binary()) for x in arrays)]
                        yield pa.RecordBatch.from_arrays(found, names=names)

    def add_up(table: pa.Table) -> pa.Table:
        found = []
        for size, kind in {*zip(table["size"].to_pylist(), table["role"].to_pylist(), strict=True)}:
            rows = table.filter((pc.field("size") == size) & (pc.field("role") == kind))
            prefix, suffix, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("prefix", "u8"), ("suffix", "u8"), ("n", "i4")))
            keys = joined(prefix, suffix)
            order = np.argsort(keys)
            keys = keys[order]
            start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            total = np.add.reduceat(n[order].astype(np.int64), start)
            start, total = start[total >= LEAST], total[total >= LEAST]
            first, same = order[start], (np.full(len(start), x, np.int32) for x in (size, kind))
            columns = *same, prefix[first].view(np.int64), suffix[first].view(np.int64), total, keys[start].view(np.int64)
            found.append(pa.table([*map(pa.array, columns)], names=[*names[1:], "key"]))
        return pa.concat_tables(found)

    dealt = docs.select("text").mapInArrow(count, "part int, size int, role int, prefix binary, suffix binary, n binary")
    return dealt.groupBy("part").applyInArrow(add_up, "size int, role int, prefix long, suffix long, n long, key long")


def _entries(words: DataFrame, ngrams: DataFrame, size: int, turn: int, least: float) -> DataFrame:
    """``key, gain, prefix, backoff, suffix, score`` for the n-grams of a size that are worked out in a turn.

    ``gain`` is what an n-gram adds to a score over backing off. One n-gram of each ``prefix`` has that
    prefix's ``backoff``. Only those that occur ``least`` times or more have ``suffix`` and ``score``.
    """
    of = lambda n, role: ngrams.where((F.col("size") == n) & (F.col("role").bitwiseAND(F.lit(role)) > 0))
    mine = words.where(_turn() == turn)
    counted = lambda n, role: (of(n, role) if n > 1 else mine).select(F.col("key").alias("prefix"), F.col("n").alias("total"))
    share = F.log10((F.col("n") - DISCOUNT) / F.col("total"))
    if size == 2:
        own, shorter = of(2, FIRST), words.select(F.col("key").alias("suffix"), F.col("score").alias("lower"))
    else:
        own = of(size, SECOND)
        shorter = of(size - 1, FIRST).join(counted(size - 2, FIRST), "prefix").select(F.col("key").alias("suffix"), share.alias("lower"))
    own = own.select("key", "prefix", "suffix", "n").join(shorter, "suffix").join(counted(size - 1, SECOND), "prefix")
    siblings = Window.partitionBy("prefix")
    kept, lower = F.sum(F.col("n") - DISCOUNT).over(siblings), F.sum(F.pow(F.lit(10.0), "lower")).over(siblings)
    left = F.greatest(1 - kept / F.col("total"), F.lit(1e-9)) / F.greatest(1 - lower, F.lit(1e-9))
    own = own.select("*", F.log10(left).alias("left"), (F.col("suffix") == F.min("suffix").over(siblings)).alias("first"))
    often = F.col("n") >= least
    return own.select(
        "key", (share - F.col("lower") - F.col("left")).alias("gain"), F.when(F.col("first") | often, F.col("prefix")).alias("prefix"),
        F.when(F.col("first"), F.col("left")).alias("backoff"), F.when(often, F.col("suffix")).alias("suffix"), F.when(often, share).alias("score"),
    )


@dataclass
class LanguageModel:
    automaton: Automaton
    rare: DataFrame  # key, known, base, gain, backoff, turn: what words and n-grams outside the automaton add to a text's scores
    tokens: int
    distinct: int
    order: int


def fit(docs: DataFrame, order: int = 3) -> LanguageModel:
    """A model of n-grams of up to ``order`` words of all texts of ``docs``."""
    counts = kept_table(_word_counts(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = int(total.tokens), int(total.distinct)
    least, none = NGRAM_SHARE * tokens, F.lit(0.0)
    words = counts.where(F.col("n") >= LEAST)  # no other word is in an n-gram that counts
    words = words.select("key", "n", F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).alias("score"))
    found: dict[int, list[DataFrame]] = {size: [] for size in range(2, order + 1)}
    with ExitStack() as until_joined:
        for turn in range(TURNS):
            with scratch_table(_ngram_counts(docs, order, turn, _bits(tokens, order, GROUP)), "ngram-counts") as ngrams:
                for size, tables in found.items():
                    own = _entries(words, ngrams, size, turn, least)
                    own = until_joined.enter_context(scratch_table(own, "shorter-ngrams")) if size < order else kept_table(own, "ngrams")
                    tables.append(own.withColumn("turn", F.lit(turn)))
        sizes = [reduce(DataFrame.unionByName, tables) for tables in found.values()]
        backoffs = [own.where("backoff IS NOT NULL").select(F.col("prefix").alias("key"), "backoff") for own in sizes]
        joined_with = lambda own, i: (
            own.join(backoffs[i], "key", "left").withColumn("backoff", F.coalesce("backoff", none)) if i < len(backoffs) else own.withColumn("backoff", none)
        )
        full = kept_table(joined_with(counts, 0), "words")
        frequent = full.where(F.col("n") >= WORD_SHARE * tokens).toArrow()  # 1 / WORD_SHARE words at most
        automaton = Automaton.of_words(frequent["key"].to_numpy().view(np.uint64), *(frequent[c].to_numpy() for c in ("n", "backoff")), tokens, distinct)
        rare = full.where(F.col("n") < WORD_SHARE * tokens).select("key", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), none.alias("gain"), "backoff", _turn())
        for i, own in enumerate(sizes, 1):
            own = joined_with(own.drop("backoff"), i)
            if i < len(sizes):
                own = kept_table(own.withColumn("prefix", F.when(F.col("score").isNotNull(), F.col("prefix"))), "ngrams")
            arcs = own.where("score IS NOT NULL").select("prefix", "suffix", "score", "backoff").toArrow()  # 1 / NGRAM_SHARE at most
            automaton.extend(*(arcs[c].to_numpy().view(np.uint64) for c in ("prefix", "suffix")), *(arcs[c].to_numpy() for c in ("score", "backoff")), i == len(sizes))
            rare = rare.unionByName(own.where("score IS NULL").select("key", F.lit(0).alias("known"), none.alias("base"), "gain", "backoff", "turn"))
    return LanguageModel(automaton, rare, tokens, distinct, order)


def _added(rows: DataFrame, model: LanguageModel, shared, turn: int, bits: int) -> DataFrame:
    """``row, n_known, base_score, score``: what this turn's share of ``model.rare`` adds to the scores of ``rows`` (``row, text``).

    A text's n-grams are spread over all groups, more of them the larger the corpus. So a group answers a whole block of
    texts with one row of arrays, and the answers that a block gets are added up together.
    """
    order, share, deal = model.order, np.uint64(TURNS - 1), TURNS * ((1 << bits) - 1)
    names, sums = ["block", "part", "rows", "counts", "keys"], {"n_known": "i8", "base_score": "f8", "score": "f8"}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, blocks = shared.value, itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, hashes, offsets in _tokens(batch.column(1)):
                ids = batch.column(0).slice(first, len(offsets) - 1).to_numpy()
                row = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
                mine = (hashes & share) == turn
                asked = [(np.flatnonzero(mine), hashes[mine], automaton.words)]
                for n, at, _, _, keys in _ngrams(hashes, offsets, order, mine):
                    chosen = mine[at - max(n - 2, 1)]  # the turn in which these n-grams were worked out
                    asked.append((at[chosen], keys[chosen], automaton.ngrams))
                for i, (at, keys, known) in enumerate(asked):
                    new = ~_places(known, keys)[1]
                    asked[i] = row[at[new]], keys[new]
                row, keys = map(np.concatenate, zip(*asked, strict=True))
                if not len(keys):
                    continue
                parts = (keys & np.uint64(deal)).astype(np.int64)
                by = np.argsort(parts * len(ids) + row)
                parts, row, keys = parts[by], row[by], keys[by]
                # Runs of one part and row, and where parts begin among the runs and among the keys.
                start = np.flatnonzero(np.append(True, (np.diff(parts) != 0) | (np.diff(row) != 0)))
                cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
                runs, counts = np.searchsorted(start, cuts), np.diff(np.append(start, len(parts))).astype(np.int32)
                arrays = _packed(ids[row[start]], runs), _packed(counts, runs), _packed(keys, cuts)
                block = np.full(len(cuts) - 1, next(blocks))
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(parts[cuts[:-1]]), *(x.cast(pa.binary()) for x in arrays)], names=names)

    answers = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("rows", *sums))])

    def answer(entries: pa.Table, asked: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        by = np.argsort(keys)
        keys, values = keys[by], [np.append(entries[c].to_numpy()[by], 0).astype(t) for c, t in zip(("known", "base", "added"), sums.values(), strict=True)]
        found = []
        for i in range(len(asked)):
            row, counts, wanted = (np.frombuffer(asked[c][i].as_py(), t) for c, t in (("rows", "i8"), ("counts", "i4"), ("keys", "u8")))
            at, there = _places(keys, wanted)
            start, at = np.cumsum(counts) - counts, np.where(there, at, len(keys))
            some = np.logical_or.reduceat(there, start)
            totals = (np.add.reduceat(value[at], start)[some] for value in values)
            found.append([asked["block"][i].as_py(), row[some].tobytes(), *(x.tobytes() for x in totals)])
        return pa.table([*zip(*found, strict=True)] or [[]] * 5, schema=answers)

    def add_up(answered: pa.Table) -> pa.Table:
        row, *values = (np.frombuffer(b"".join(answered[c].to_pylist()), t) for c, t in {"rows": "i8", **sums}.items())
        rows, at = np.unique(row, return_inverse=True)
        totals = (np.bincount(at, value, len(rows)).astype(t) for value, t in zip(values, sums.values(), strict=True))
        return pa.table([rows, *totals], names=["row", *sums])

    part = F.col("key").bitwiseAND(F.lit(deal)).alias("part")
    entries = model.rare.where(F.col("turn") == turn).select(
        part, "key", "known", "base", (F.col("base") + F.col("gain") + F.col("backoff")).alias("added")
    )
    asked = rows.mapInArrow(ask, "block long, part long, rows binary, counts binary, keys binary")
    answered = entries.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, "block long, rows binary, n_known binary, base_score binary, score binary")
    return answered.groupBy("block").applyInArrow(add_up, "row long, n_known long, base_score double, score double")


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs`` (``doc_id, text``).

    Scores are log10 probabilities of the whole text: ``base_score`` by single words, ``score`` by the automaton.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.automaton)
    unseen = -float(np.log10(model.tokens + model.distinct + 1))
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for first, hashes, offsets in _tokens(batch.column(2)):
                words, counts = automaton.numbers(hashes), np.diff(offsets)
                total = np.add.reduceat(automaton.word_backoff[words] + automaton.traverse(words, offsets), offsets[:-1])
                n_rare = np.add.reduceat((words == len(automaton.words)).astype(np.int64), offsets[:-1])
                base = np.add.reduceat(automaton.word_score[words], offsets[:-1]) + unseen * n_rare
                own = counts, counts - n_rare, base, total + unseen * n_rare
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, len(counts)) for i in (0, 1)), *map(pa.array, own)], names=names)

    # Every turn reads the documents again, maybe in another order, so rows are known by what they hold.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    bits = _bits(model.tokens, model.order, LOOKUP_GROUP)
    added = [kept_table(_added(rows.select("row", "text"), model, shared, turn, bits), "added-scores") for turn in range(TURNS)]
    ids = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row long, doc_id {ids}, n_tokens long, n_known long, base_score double, score double")
    sums = ["n_known", "base_score", "score"]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), added, found).groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.count("n_tokens").alias("copies"), *(F.sum(c).alias(c) for c in sums)
    )
    # Equal rows were added up, and each gets its part.
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return found.select("doc_id", "n_tokens", (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"), *((F.col(c) / F.col("copies")).alias(c) for c in sums[1:]), each.alias("copy")).drop("copy")


def held_out(doc_id: str = "doc_id") -> Column:
    return remainder(doc_id, 7) == 2


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of most of the corpus: odd texts stand out, and so does a model that only learned by heart."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
