"""SimHash classes against brute force."""

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm import simhash

SCHEMA = "doc_id long, text string"


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """The class of each fingerprint, named by its smallest member."""
    name = {v: v for v in values}

    def top(v):
        while name[v] != v:
            v = name[v]
        return v

    for u in name:
        for v in name:
            if u < v and (u ^ v).bit_count() <= 2:
                a, b = sorted((top(u), top(v)))
                name[b] = a
    return {v: top(v) for v in name}


def test_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks()
    assert len(masks) == 7
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


def test_classes_of_documents(spark, scratch):
    rng = random.Random(3)
    words = [rng.choice(["Ort", "a", "é", "of", "THE", "x y", "hill"]) + str(i % 50) for i in range(400)]
    texts = [None, "", " \t\n", "One", "one two", "ONE  two", "one two three", "\x1f odd"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 60, 300]))
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n "]).join(copy))
    texts += [" ".join(words * 200), texts[9], texts[9]]
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[9]), (None, "no id")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("bits", F.lit("clash")).withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    prints = {t: slow_fingerprint(t) for t in set(texts) | {"no id"}}
    top = components(set(prints.values()))
    first = {}
    for i, t in rows:
        if i is not None:
            root = top[prints[t]]
            first[root] = min(first.get(root, i), i)
    want = [(i, f"{prints[t]:016x}", first.get(top[prints[t]])) for i, t in rows]
    found = simhash.fingerprint_classes(spark, scratch)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert len(set(first.values())) < len(rows) - 20


def test_crowded_buckets_link_like_small_ones(spark):
    rng = random.Random(5)
    seen = set()
    for spread in (6, 14, 64):  # families of near copies, and single fingerprints
        base = rng.getrandbits(64)
        for _ in range(150):
            seen.add(base ^ sum(1 << b for b in set(rng.choices(range(spread), k=rng.randrange(6)))) if spread < 64 else rng.getrandbits(64))
    seen |= {0, 1, 3, (1 << 64) - 1, (1 << 63) - 1}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    bits = spark.createDataFrame([(signed(v),) for v in seen], "bits long")
    found = [tuple(r) for r in simhash.links(bits).collect()]
    assert all(u < v and ((u ^ v) % (1 << 64)).bit_count() <= 2 for u, v in found)
    want = components(seen)
    name = {signed(v): signed(v) for v in seen}
    changed = True
    while changed:
        changed = False
        for u, v in found:
            low = min(name[u], name[v])
            changed |= name[u] != name[v]
            name[u] = name[v] = low
    classes = lambda named: {frozenset(k for k in named if named[k] == v) for v in set(named.values())}
    assert classes(name) == classes({signed(k): v for k, v in want.items()})


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
