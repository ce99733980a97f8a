"""Ranked search against brute force."""

import collections
import math
import random
import re

import numpy as np
import pytest

from linkrank.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, k=10):
    counted = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    holding = collections.Counter(t for _, c in counted for t in c)
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(c.total() for _, c in counted)
    wanted = collections.defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms_of(t))
    out = []
    for item, terms in wanted.items():
        scored = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if t in c
            )
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, pos + 1, None if no_id else i, -s) for pos, (s, no_id, i) in enumerate(sorted(scored)[:k])]
    return out


def made_up(n, seed=1):
    rng = random.Random(seed)
    words = [f"{rng.choice(['Alpha', 'é', 'of', 'THE', 'x_y'])}{i}" for i in range(120)]
    skewed = lambda size: " ".join(words[min(int(rng.expovariate(0.05)), 119)] for _ in range(size))
    docs = [(i, skewed(rng.choice([1, 5, 40, 400]))) for i in range(n)]
    docs += [(n + i, t) for i, (_, t) in enumerate(docs[:40])]  # copies, so scores tie
    docs += [(9000, None), (9001, ""), (9002, "- !"), (None, docs[0][1]), (9003, words[0] * 2000 + " " + "of9 " * 60_000)]
    items = [(i, skewed(rng.choice([1, 8, 30]))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "nowhere-found"), (33, words[3]), (33, words[4]), (None, words[5]), (4, items[4][1])]
    return docs, items


@pytest.mark.parametrize("size", [1 << 20, 2000])
def test_items_find_their_best_documents(spark, scratch, monkeypatch, size):
    docs, items = made_up(600)
    monkeypatch.setattr(search, "BLOCK_TERMS", max(60, size >> 6))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    frame.selectExpr("*", "'clash' AS rank", "1 AS score").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = search.best_documents(spark, scratch)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(docs, items), key=repr)


def test_small_shards_and_early_ends():
    docs, _ = made_up(3000, seed=2)
    docs = [(i, t) for i, t in docs if i is not None and t]
    import pyarrow as pa

    known = np.unique(search.Splitter(search.NOT_ALPHANUMERIC, lower=True)(next(search.chunks(pa.array([" ".join(t for _, t in docs[:300])]), 1 << 30))).hash)
    found = list(search.postings(pa.array([t for _, t in docs]), known))
    weight = search.weights(len(docs), np.bincount(np.concatenate([f.term for f in found]), minlength=len(known)))
    n_terms = int(sum(f.lengths.sum() for f in found))
    shard = search.Shard(found, np.array([i for i, _ in docs]), (len(docs), n_terms), weight)
    rng = np.random.default_rng(1)
    for _ in range(40):
        terms = rng.choice(len(known), rng.integers(1, 12), replace=False)
        every = np.zeros(len(docs), np.int64)
        for t in terms:
            span = slice(shard.starts[t], shard.starts[t + 1])
            every[shard.document[span]] += shard.gain[span]
        floor = int(rng.choice([1, np.sort(every)[-3]]))
        scores, ids = shard.best(terms, 10, floor)
        enough = max(floor, int(np.sort(every)[-10]), 1)
        want = {(int(i), int(s)) for i, s in zip(shard.ids, every) if s >= enough}
        assert want <= set(zip(ids.tolist(), scores.tolist(), strict=True))


def test_no_documents_or_no_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert search.search(none, some, "doc_id").collect() == []
    assert search.search(some, none, "doc_id").collect() == []
