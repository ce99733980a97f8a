"""Counts that describe how a text is written, for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkrank.llm.words import Splitter, Texts, chunks, mix, windows

SYMBOLS = b"#*$%&|<>"
_WORDS, _LINES = Splitter(), Splitter(b"\n")


def _flags(codes: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(codes)] = True
    return found


_KINDS = {
    "n_symbols": _flags(SYMBOLS),
    "n_upper": _flags(bytes(range(ord("A"), ord("Z") + 1))),
    "n_digits": _flags(b"0123456789"),
    "n_stops": _flags(b".?"),
    "n_marks": _flags(b"!"),
    "n_commas": _flags(b",;:"),
}
_CONTINUES = np.arange(256) & 0xC0 == 0x80


def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))


def _of(texts: Texts) -> dict[str, np.ndarray]:
    words, lines = _WORDS(texts), _LINES(texts)
    n = len(texts)
    found = {"n_words": words.counts}
    characters = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(_WORDS.kept[texts.data] & ~_CONTINUES[texts.data], out=characters[1:])
    found["word_chars"] = np.diff(characters[texts.offsets])
    found |= {name: texts.per_row(flags[texts.data]) for name, flags in _KINDS.items()}

    filled = np.searchsorted(words.start, lines.stop) > np.searchsorted(words.start, lines.start)
    rows = lines.rows[filled]
    _, first = np.unique(_in_row(lines.hash[filled], rows), return_index=True)
    found["n_lines"] = np.bincount(rows, minlength=n)
    found["n_dup_lines"] = found["n_lines"] - np.bincount(rows[first], minlength=n)

    hashes, at = windows(words, 3)
    rows = words.rows
    _, which, counts = np.unique(_in_row(hashes, rows[at]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(rows) + 3, bool)
    for k in range(3):
        repeated[at[counts[which] > 1] + k] = True
    found["n_repeat_words"] = np.bincount(rows[repeated[: len(rows)]], minlength=n)
    _, first = np.unique(_in_row(words.hash, rows), return_index=True)
    found["n_distinct"] = np.bincount(rows[first], minlength=n)
    return found


NAMES = ("n_words", "word_chars", *_KINDS, "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct")


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each whole text of a column; a null or empty text has zeros.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word that equal an
    earlier line, ``n_repeat_words`` words in three-word windows that the text holds twice or more.
    """
    parts = [_of(texts) for texts in chunks(column)]
    return {name: np.concatenate([np.zeros(0, np.int64), *(p[name] for p in parts)]) for name in NAMES}
