"""Byte-pair encoding and decoding with a given public vocabulary.

A word's parts lie in one contiguous array beside the merge ranks of adjacent
parts. The encoder repeatedly scans for the smallest rank, deletes the boundary
it belongs to and refreshes the ranks of the two neighbours, for all new words
of one length at once. That is quadratic in the length of a word but fastest
for the short words that text is made of; a word of over ``LONG_WORD`` bytes
picks the same merges from a heap.

Vocabulary files are ``tokenizers`` JSON files of the kind "normalise, split by
a pattern, byte-level BPE with an end-of-word mark". Each is read once on the
Spark driver and broadcast: its size is fixed by the file.

Null and empty texts have no tokens and decode to an empty text. Repeated rows
and further columns are kept as they are.
"""

from __future__ import annotations

import copy
import heapq
import itertools
import json
import os
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from linkrank.llm.words import slices
from linkrank.sources.tables import read_table

LONG_WORD = 128
NO_MERGE = 1 << 60
CONTROLS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile("[^\\S\x1c-\x1f]+")
#: Distinct white-space separated strings whose tokens a task remembers.
REMEMBERED = 100_000
#: Characters of text that are cut into strings at a time; the strings take many times the memory of the text.
PART_CHARACTERS = 1 << 18


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = itertools.count(0x100)
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordBpe:
    """Encodes and decodes texts as the vocabulary in ``spec`` (a parsed JSON file) says."""

    def __init__(self, spec: dict):
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("only BPE vocabularies with an end-of-word mark and no decoder are supported")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in letters], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        by_id = {i: s for s, i in (vocabulary | self.special).items()}
        self.strings = [by_id.get(i) for i in range(max(by_id) + 1)]
        self.known: dict[str, bytes] = {}  # tokens as 32-bit integers

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, ``NO_MERGE`` where it has none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank_of[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word. Words of one length share arrays with a row for each word."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        found: list = [None] * len(words)
        for length, rows in by_length.items():
            raw = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(-1, length)
            parts = self.inner[raw]
            parts[:, -1] = self.last[raw[:, -1]]
            if length > LONG_WORD:
                for i, row in zip(rows, parts, strict=True):
                    found[i] = self._merge_long(row.tolist())
                continue
            rows, ranks = np.array(rows), self.ranks(parts[:, :-1], parts[:, 1:])
            while len(rows):
                best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
                lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
                done = lowest == NO_MERGE
                for i, row in zip(rows[done].tolist(), parts[done].tolist(), strict=True):
                    found[i] = row
                going = ~done
                rows, parts, ranks, best, lowest = rows[going], parts[going], ranks[going], best[going], lowest[going]
                n, width = parts.shape
                if not n:
                    break
                # The boundary with the smallest rank goes; what stood behind it moves up.
                each = np.arange(n)
                parts[each, best] = self.merged[lowest]
                parts = parts[np.arange(width) != best[:, None] + 1].reshape(n, width - 1)
                ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(n, width - 2)
                for near, has in ((best - 1, best > 0), (best, best < width - 2)):
                    row, at = each[has], near[has]
                    ranks[row, at] = self.ranks(parts[row, at], parts[row, at + 1])
        return found

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, the next one taken from a heap."""

        def pushed(pairs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
            left, right = ([parts[p[k]] for p in pairs] for k in (0, 1))
            ranks = self.ranks(np.array(left, np.int64), np.array(right, np.int64)).tolist()
            return [(r, i, a, b) for r, (i, _), a, b in zip(ranks, pairs, left, right, strict=True) if r != NO_MERGE]

        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = pushed([(i, i + 1) for i in range(n - 1)])
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for entry in pushed([(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < n]):
                heapq.heappush(heap, entry)
        return [p for p in parts if p >= 0]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the tokens of strings without white space, which no word spans."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(pieces)
        words = [[p] if p.isalpha() else self.word_pattern.findall(p) for p in new]
        tokens = iter(self.merge([w.encode() for ws in words for w in ws]))
        for piece, ws in zip(new, words, strict=True):
            self.known[piece] = array("i", itertools.chain.from_iterable(itertools.islice(tokens, len(ws)))).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        found, at = [], 0
        while at < len(texts):
            to, size = at, 0
            while to < len(texts) and size < PART_CHARACTERS:
                size += len(texts[to] or "")
                to += 1
            found += self._encode_part(texts[at:to])
            at = to
        return found

    def _encode_part(self, texts: list[str | None]) -> list[np.ndarray]:
        runs = [self._runs(t or "") for t in texts]
        self._learn({p for row in runs for run in row if isinstance(run, list) for p in run})
        tokens = self.known.__getitem__
        return [
            np.frombuffer(b"".join(itertools.chain.from_iterable(
                map(tokens, run) if isinstance(run, list) else (array("i", [run]).tobytes(),) for run in row
            )), np.int32)
            for row in runs
        ]

    def _runs(self, text: str) -> list[list[str] | int]:
        """A text as lists of strings without white space, with special tokens' ids between them."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [self.special[p] if p in self.special else self._pieces(p) for p in parts]
        return [self._pieces(text)]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if not text.isascii():
            # Characters are lower-cased one by one, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split() also cuts at these four control characters, which aren't white space here.
        return WHITE_SPACE.split(text) if CONTROLS.search(text) else text.split()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, joined by spaces; unknown ids give nothing."""
        known = ids[(ids >= 0) & (ids < len(self.strings))]
        return " ".join(filter(None, map(self.strings.__getitem__, known.tolist())))


def load_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _with_column(df: DataFrame, name: str, kind, make) -> DataFrame:
    """``df`` with column ``name``, made of each Arrow batch by ``make()(batch)``; a column so named is replaced."""
    kept = [c for c in df.columns if c.lower() != name.lower()]
    schema = StructType([*(StructField(f.name, f.dataType) for f in df.schema if f.name in kept), StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = make()
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), column(part)], names=[*kept, name])

    return df.mapInArrow(run, schema)


def _shared(spark: SparkSession, path: str):
    """A function that gives each task the vocabulary's codec, with a memory that ends with the task."""
    shared = spark.sparkContext.broadcast(WordBpe(load_spec(path)))

    def codec() -> WordBpe:
        own = copy.copy(shared.value)
        own.known = {}
        return own

    return codec


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the tokens of each whole text as an array in column ``ids``."""
    new_codec = _shared(docs.sparkSession, vocabulary)

    def make():
        codec = new_codec()

        def column(batch: pa.RecordBatch) -> pa.Array:
            found = codec.encode(batch.column(text).to_pylist())
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0, np.int32)]))

        return column

    return _with_column(docs, ids, ArrayType(IntegerType()), make)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each array of token ids in column ``text``; null ids give an empty text."""
    new_codec = _shared(tokens.sparkSession, vocabulary)

    def make():
        codec = new_codec()
        none = np.zeros(0, np.int32)

        def column(batch: pa.RecordBatch) -> pa.Array:
            rows = (np.asarray(x.values.drop_null()) if x.is_valid else none for x in batch.column(ids))
            return pa.array(map(codec.decode, rows), pa.string())

        return column

    return _with_column(tokens, text, StringType(), make)


def default_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, its token count and digests of its tokens and of the text they decode to.

    Comparing two runs' digests shows which documents a change of the
    vocabulary or of the texts has touched, without keeping the tokens.
    """
    path = vocabulary or default_vocabulary()
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
