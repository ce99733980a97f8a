"""Finds names of a large list in texts.

The list is never sent to the tasks that read texts. These get a bit filter of fixed
size that knows how names begin and end, and hand on every stretch of text that may be
a name, with its places. A join with the list tells which are; then each text's names
are read from left to right, the longest first. A filter that many names have filled
lets more stretches pass, and changes no result.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import PIECE, WORD, spaced

FILTER_BITS = 1 << 26
#: Texts that a worker holds as Python objects at a time.
TEXTS = 64
#: Follows a name in the filter, so that whole names differ from beginnings.
_END = b"\0"


def _beginnings(name: str, size: int) -> Iterator[int]:
    """Filter bits of a name: one after each of its pieces, and one for the whole."""
    state = 0
    for piece in PIECE.findall(name):
        state = zlib.crc32(piece.encode(), state)
        yield state % size
    yield zlib.crc32(_END, state) % size


def _name_filter(names: DataFrame, size: int) -> bytes:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((b for name in batch.column(0).to_pylist() for b in _beginnings(name, size)), np.int64)
            bits = np.unique(bits)
            yield pa.RecordBatch.from_arrays([pa.array(bits)], names=["bit"])

    words = names.select("name").mapInArrow(run, "bit long").groupBy(F.expr("bit DIV 32").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 AS int))")).alias("bits")).toArrow()  # size / 32 rows at most
    table = np.zeros(size // 32, "<u4")
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def possible_names(stretches: Iterable[str], known: bytes) -> dict[str, list[int]]:
    """Parts of texts that pass the filter, and where they start; places go on from one stretch to the next."""
    found, first, size = defaultdict(list), 0, 8 * len(known)
    for stretch in stretches:
        text = spaced(stretch)
        pieces = PIECE.findall(text)
        is_word = [WORD.match(p) is not None for p in pieces] + [False]
        raw, start = [p.encode() for p in pieces], 0
        for i, piece in enumerate(pieces):
            if is_word[i] or not (i and is_word[i - 1]):  # no word goes on into the name
                state, end = 0, start
                for j in range(i, len(pieces)):
                    state = zlib.crc32(raw[j], state)
                    bit = state % size
                    if not known[bit >> 3] >> (bit & 7) & 1:
                        break
                    end += len(pieces[j])
                    bit = zlib.crc32(_END, state) % size
                    if known[bit >> 3] >> (bit & 7) & 1 and (is_word[j] or not is_word[j + 1]):
                        found[text[start:end]].append(first + start)
            start += len(piece)
        first += len(text) + 1
    return found


def read_in_order(names: Iterable[tuple[str, list[int]]]) -> Counter[str]:
    """How often each name counts if a text is read from left to right, the longest name at a place first."""
    counts, end = Counter(), 0
    for start, length, name in sorted((start, -len(name), name) for name, places in names for start in places):
        if start >= end:
            counts[name] += 1
            end = start - length
    return counts


def find_names(texts: DataFrame, names: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``record, name, n``: how often each text (``record, stretches``) holds each of the ``names`` (``name``, as :func:`spaced` writes them)."""
    names = names.select("name").distinct()
    known = texts.sparkSession.sparkContext.broadcast(_name_filter(names, filter_bits))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            for record, stretches in zip(*(c.to_pylist() for c in part.columns), strict=True):
                found = possible_names(stretches or (), known.value)
                columns = [record] * len(found), list(found), list(found.values())
                kinds = pa.int64(), pa.string(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["record", "name", "places"])

    @F.arrow_udf("map<string,bigint>")
    def in_order(found: pa.Array) -> pa.Array:
        parts = (found.slice(at, TEXTS).to_pylist() for at in range(0, len(found), TEXTS))
        counts = ([(f["name"], f["places"]) for f in text] for part in parts for text in part)
        return pa.array([list(read_in_order(c).items()) for c in counts], pa.map_(pa.string(), pa.int64()))

    parts = texts.select("record", "stretches").mapInArrow(possible, "record long, name string, places array<long>")
    # A text's names are no more than the text itself.
    by_text = parts.join(names, "name").groupBy("record").agg(F.collect_list(F.struct("name", "places")).alias("found"))
    return by_text.select("record", F.explode(in_order("found")).alias("name", "n"))
