"""Finds secrets that slipped into texts, such as access tokens and passwords.

Any unbroken run of letters, digits and ``_-+/.`` that is long enough and mixes
letters and digits is a candidate, with the one or two ``=`` that may pad it; any
other ``=`` parts a name from its value. Most candidates are harmless: file names,
addresses, checksums. A random forest removes these by a candidate's length, its
changes between kinds of characters, how much of it dictionary words cover, whether
it reads like a path or has the form of a known kind of token, and the words beside it. The forest is trained in numpy on
labelled findings.

Null and empty texts have no findings. Repeated documents get equal answers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.secret_examples import ASKS, OTHERS, WORDS, labelled_findings
from linkrank.llm.tables import packed, unpacked, without_spans
from linkrank.llm.words import Splitter, Texts, chunks, slices
from linkrank.sources.tables import read_table

SHORTEST, NEAR = 10, 48
TREES, DEPTH, TRIES = 40, 9, 12
#: A candidate counts as a secret from this share of the forest's votes on.
SECRET = 0.6
REPLACEMENT = "<secret>"

_INSIDE = set(b"_-+/.") | {b for b in range(128) if chr(b).isalnum()}
_SEPARATORS = bytes(set(range(256)) - _INSIDE)
_DICTIONARY = re.compile("|".join(sorted({*WORDS, *ASKS}, key=len, reverse=True)))
#: Whole words, or parts of names such as DB_PASSWORD; "author" does not ask for anything.
_ASKS = re.compile(rf"(?<![a-z])(?:{'|'.join(re.escape(a).replace('_', '[_ -]?') for a in ASKS)})s?(?![a-z])")
#: Parts of compounds such as "mid-20th-century" and "covid-19-related".
_PLAIN = re.compile(r"[a-z]+|[0-9]+(?:st|nd|rd|th|s)?")
#: A private key in its usual frame is one finding, whatever its lines look like.
_KEY_BLOCK = re.compile(rb"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[^-]*(?:-{1,4}[^-]+)*-----END \1-----")
_OTHERS = re.compile(rf"\b(?:{'|'.join(OTHERS)})\b")
#: Forms that issuers give their tokens, so that they can be told without any word beside them.
_ISSUED = re.compile(r"(?s:-----begin .*)|(?:akia|asia)[a-z0-9]{16}|(?:gh[opsur]_|glpat-|[sr]k_live_|xox[abeprs]-|npm_)[a-z0-9_-]{16,}|eyj[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}")
_KINDS = str.maketrans({chr(b): "d" if chr(b).isdigit() else "u" if chr(b).isupper() else "l" if chr(b).islower() else "-" for b in range(128)})


def features(before: str, candidate: str, after: str) -> list[float]:
    n, low = len(candidate), candidate.lower()
    kinds = candidate.translate(_KINDS)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(low).values())
    near = " ".join(re.sub(r"[^a-z0-9_]+", " ", before.lower()).split()[-2:])
    parts = [part for part in re.split(r"[-_/.+=]+", low) if part]
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        sum(len(w) for w in _DICTIONARY.findall(low)) / n,
        kinds.count("d") / n,
        entropy / math.log2(n + 1),
        float(set(low) <= set("0123456789abcdef")),
        low.count("/") + low.count("."),
        float(bool(re.search(r"\.[a-z]{2,4}$", low))),
        float(bool(_ASKS.search(near))),
        float(bool(_OTHERS.search(near))),
        float(bool(re.search(r"[=:]\W*$", before))),
        float(after[:1] in ("'", '"')),
        float(bool(_ISSUED.fullmatch(low.rstrip(".")))),
        sum(bool(_PLAIN.fullmatch(part)) for part in parts) / max(len(parts), 1) if len(parts) > 1 else 0.0,
        float(after[:1] == "@" and bool(re.search(r"://[^\s/:@]*:$", before))),
    ]


@dataclass
class Forest:
    """Trees in arrays: node ``i`` sends a row to ``2 i + 1`` if its feature is at most the split, else to ``2 i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    share: np.ndarray

    @classmethod
    def trained(cls, x: np.ndarray, y: np.ndarray, seed: int = 1) -> "Forest":
        rng = np.random.default_rng(seed)
        shape = (TREES, 2 ** (DEPTH + 1) - 1)
        feature, split, share = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for tree in range(TREES):
            held = {0: rng.integers(0, len(x), len(x))}
            for node in range(shape[1]):
                if node not in held:
                    continue
                rows = held.pop(node)
                own = y[rows]
                share[tree, node] = own.mean()
                if node >= 2**DEPTH - 1 or len(rows) < 6 or own.min() == own.max():
                    continue
                best = None
                for k in rng.integers(0, x.shape[1], TRIES):
                    at = x[rng.choice(rows), k]
                    left = x[rows, k] <= at
                    if left.all():
                        continue
                    impurity = sum(part.sum() * (1 - part.mean()) for part in (own[left], own[~left]))
                    best = min(best or (np.inf,), (impurity, k, at))
                if best:
                    _, feature[tree, node], split[tree, node] = best
                    left = x[rows, best[1]] <= best[2]
                    held[2 * node + 1], held[2 * node + 2] = rows[left], rows[~left]
        return cls(feature, split, share)

    def score(self, x: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(x)), np.arange(len(x))
        for feature, split, share in zip(self.feature, self.split, self.share, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                right = x[each, feature[node]] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += share[node]
        return total / len(self.share)


def fit(findings: Iterable[tuple[str, str, str, bool]] | None = None) -> Forest:
    """A forest for labelled findings: text before, candidate, text after, whether it is a secret."""
    findings = list(findings if findings is not None else labelled_findings())
    return Forest.trained(np.array([features(*f[:3]) for f in findings]), np.array([f[3] for f in findings], float))


def _padded(texts: Texts, stop: np.ndarray) -> np.ndarray:
    """Ends of words with the one or two ``=`` that follow them, unless a value comes next."""
    inside = np.zeros(256, bool)
    inside[list(_INSIDE)] = True
    # Two bytes beyond the last text, so that every word has something after it.
    data = np.append(texts.data, np.zeros(3, np.uint8))
    end = texts.offsets[np.searchsorted(texts.offsets, stop, "left")]
    one = (stop < end) & (data[stop] == ord("="))
    two = one & (stop + 1 < end) & (data[stop + 1] == ord("="))
    to = stop + one + two
    goes_on = (to < end) & (inside[data[to]] | (data[to] == ord("=")))
    return np.where(goes_on, stop, to)


def _key_blocks(texts: Texts) -> list[tuple[int, int, int]]:
    """Row, first and last + 1 byte of each framed private key."""
    data = texts.data.tobytes()
    if b"PRIVATE KEY-----" not in data:
        return []
    found = [(int(np.searchsorted(texts.offsets, m.start(), "right")) - 1, m.start(), m.end()) for m in _KEY_BLOCK.finditer(data)]
    return [(row, a, b) for row, a, b in found if b <= texts.offsets[row + 1]]


def _candidates(column: pa.Array) -> Iterator[tuple[int, int, int, list[float]]]:
    """Row, first and last + 1 byte, and features of each candidate in a text column."""
    splitter = Splitter(_SEPARATORS)
    codes = np.arange(256)
    digit = (codes >= 48) & (codes < 58)
    letter = ((codes | 32) >= 97) & ((codes | 32) < 123)
    for texts in chunks(column):
        words = splitter(texts, hashed=False)
        stop = _padded(texts, words.stop)
        long = stop - words.start >= SHORTEST
        start, stop, rows = words.start[long], stop[long], words.rows[long]
        for kind in (digit, letter):
            total = np.concatenate([[0], np.cumsum(kind[texts.data])])
            mixed = total[stop] > total[start]
            start, stop, rows = start[mixed], stop[mixed], rows[mixed]
        spans = list(zip(rows.tolist(), start.tolist(), stop.tolist(), strict=True))
        if blocks := _key_blocks(texts):
            inside = lambda a: any(first <= a < last for _, first, last in blocks)
            spans = sorted([*blocks, *(span for span in spans if not inside(span[1]))], key=lambda span: span[1])
        for row, a, b in spans:
            first, last = int(texts.offsets[row]), int(texts.offsets[row + 1])
            before, candidate, after = (bytes(texts.data[i:j]).decode(errors="replace") for i, j in ((max(first, a - NEAR), a), (a, b), (b, min(last, b + 8))))
            yield texts.first + row, a - first, b - first, features(before, candidate, after)


def scan(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with ``n_candidates`` and ``secrets``: ``start, stop, score`` of each, in bytes of the text. Columns so named are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    rows = packed(docs, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        for batch in slices(batches):
            found = list(_candidates(batch.column(1)))
            scores = shared.value.score(np.array([f[3] for f in found])) if found else []
            counts, secrets = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for (row, start, stop, _), score in zip(found, scores, strict=True):
                counts[row] += 1
                if score >= SECRET:
                    secrets[row].append({"start": start, "stop": stop, "score": float(score)})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts), pa.array(secrets, kind)], names=["row", "text", "n_candidates", "secrets"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_candidates long, secrets array<struct<start:long,stop:long,score:double>>"
    added = ["n_candidates", "secrets"]
    kept = [c for c in docs.columns if c.lower() not in added]
    return unpacked(rows.mapInArrow(run, schema), [*kept, *added], "text", *added)


def redact(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with each secret replaced by ``<secret>`` and a column ``n_chars`` brought up to date; other texts stay as they are."""
    apart = ["text", *(c for c in docs.columns if c == "n_chars")]
    found = scan(packed(docs, *apart), forest)
    has = F.size("secrets") > 0
    cleaned = found.withColumn("text", F.when(has, without_spans("text", "secrets", REPLACEMENT)).otherwise(F.col("text")))
    if "n_chars" in apart:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(has, length).otherwise(F.col("n_chars")))
    return unpacked(cleaned, docs.columns, *apart)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets, so that they can be revoked as well as removed; the secrets themselves aren't repeated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan(docs, fit()).select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), "secrets")
