"""Words of Arrow text columns as numpy arrays.

Texts are read as their UTF-8 bytes, a quarter megabyte at a time, so working
memory stays small however large a batch is; only a single longer text takes
memory in proportion to its own length. A word is a run of bytes outside a set
of ASCII separators and is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
PART_BYTES = 2 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` at least."""
    global _POWERS
    if len(_POWERS[0]) < n:
        steps = np.full((2, n), 1, np.uint64)
        steps[0, 1:] = _BASE
        steps[1, 1:] = pow(_BASE, -1, 1 << 64)
        if n > CHUNK_BYTES:  # one long text: its powers aren't kept
            return tuple(np.cumprod(steps, axis=1))
        _POWERS = tuple(np.cumprod(steps, axis=1))
    return _POWERS


@dataclass
class Texts:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their bytes, end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column, about ``size`` bytes at a time; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in parts of about ``PART_BYTES`` bytes, one row at least, so that little is worked on at a time."""
    for batch in batches:
        rows = max(1, min(1000, batch.num_rows * PART_BYTES // max(batch.nbytes, 1)))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


@dataclass
class Words:
    """The words of some texts in order: row ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    start: np.ndarray
    stop: np.ndarray
    offsets: np.ndarray
    hash: np.ndarray | None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class Splitter:
    """Cuts texts into words at ``separators``, ignoring the case of A-Z if ``lower``."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        self.kept = np.ones(256, bool)
        self.kept[list(separators)] = False
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        if lower:
            self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.values[~self.kept] = 0

    def __call__(self, texts: Texts, hashed: bool = True) -> Words:
        data, n = texts.data, len(texts.data)
        edge = np.zeros(n + 1, bool)
        edge[texts.offsets] = True
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.kept[data]
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        stop = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        found = Words(start, stop, np.searchsorted(start, texts.offsets), None)
        if hashed:
            found.hash = np.zeros(0, np.uint64)
            if len(start):
                up, down = _powers(n)
                found.hash = mix(np.add.reduceat(self.values[data] * up[:n], start) * down[start])
        return found


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the position of each run's first word.

    With ``short``, a row of fewer words, but not none, gives its whole sequence.
    """
    n = len(words.hash)
    at, ends = np.arange(n), np.repeat(words.offsets[1:], words.counts)
    total = mix(np.minimum(ends - at, size).astype(np.uint64))
    for k in range(min(size, n)):
        part = mix(words.hash[k:] + np.uint64(k + 1))
        part[at[: n - k] + k >= ends[: n - k]] = 0
        total[: n - k] += part * np.uint64(2 * k + 1)
    whole = at + size <= ends
    if short:
        whole |= (at == np.repeat(words.offsets[:-1], words.counts)) & (ends - at < size)
    at = np.flatnonzero(whole)
    return mix(total[at]), at
