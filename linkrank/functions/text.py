"""Text helpers: Unicode words and case folding, and the ``(name,rank)`` line parser."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A rank output line: "(" name "," number ")", the name running to the last comma.
RANK_LINE = r"(?s)^\((.*),([^,]*)\)\z"
# A Java or plain decimal number: digits, optional fraction, optional exponent.
RANK_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


# Characters with the Unicode property White_Space.
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
# A word: letters with their marks, and numbers.
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def folded_text(text: str) -> str:
    """The form shared by all spellings that differ only in case or in how accents are encoded."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold())


def count_words(stretches: Iterable[str]) -> Counter[str]:
    """How often each word occurs, in its folded form; no word goes beyond its stretch of text."""
    found = Counter(word for stretch in stretches for word in WORD.findall(stretch))
    total: Counter[str] = Counter()
    for word, n in found.items():
        total[folded_text(word)] += n
    return total


def link_phrase(stretches: Iterable[str]) -> str:
    """The text of a link in folded form, each run of white space as one blank."""
    return folded_text(WHITE_SPACE.sub(" ", "".join(stretches)).strip(" "))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _distinct_words(s: pd.Series) -> pd.Series:
    return s.map(lambda text: sorted(count_words([text])), na_action="ignore")


def distinct_words(c) -> Column:
    """The different words of a text, folded and in order."""
    return _distinct_words(F.col(c) if isinstance(c, str) else c)


@F.pandas_udf(T.StringType())
def _casefold(s: pd.Series) -> pd.Series:
    return s.map(str.casefold, na_action="ignore")


def casefold(c) -> Column:
    """Unicode full case folding (``'Straße'`` and ``'STRASSE'`` fold alike).

    Spark's ``lower`` maps characters one to one, so it misses folds such as
    ``ß -> ss``; this runs Python's ``str.casefold`` in Arrow batches.
    """
    return _casefold(F.col(c) if isinstance(c, str) else c)


def parse_rank_line(value) -> tuple[Column, Column]:
    """``(node_id, rank)`` of a ``(name,rank)`` line; both NULL when the line does not parse."""
    v = F.col(value) if isinstance(value, str) else value
    ok = v.rlike(RANK_LINE) & F.regexp_extract(v, RANK_LINE, 2).rlike(RANK_NUMBER)
    name = F.when(ok, F.regexp_extract(v, RANK_LINE, 1))
    rank = F.when(ok, F.regexp_extract(v, RANK_LINE, 2).cast("double"))
    return name, rank


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


# Names of pages may hold underscores for blanks.
BLANKS = regex.compile(r"[\p{White_Space}_]+")
# A run of word characters, or any other single character.
PIECE = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]")


def spaced(text: str) -> str:
    """``text`` with each run of white space and underscores as one blank."""
    return BLANKS.sub(" ", text)
