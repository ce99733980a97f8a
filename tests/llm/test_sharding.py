import collections
import zlib

from linkrank.llm.sharding import exchanges, shard_documents


def check(spark, texts, shards):
    docs = list(enumerate(texts))
    rows = shard_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), shards).collect()
    raw = {i: (t or "").encode() for i, t in docs}
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(b) + 8, zlib.crc32(b)) for i, b in raw.items()]
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    sizes = [len(by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(by_shard) <= set(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    where = collections.defaultdict(set)
    for r in rows:
        where[raw[r.doc_id]].add(r.shard)
    return {text: len(found) for text, found in where.items()}


def test_copies_share_a_shard_and_sizes_stay_even(spark):
    texts = [f"text {i}" for i in range(150)] + [f"copied {i % 20}" for i in range(70)] + [None, "", None]
    spread = check(spark, texts, 5)
    assert max(spread.values()) == 1


def test_a_group_larger_than_a_shard_fills_as_few_as_it_can(spark):
    spread = check(spark, ["same"] * 100 + [f"text {i}" for i in range(101)] + ["a", "a"], 8)
    assert spread[b"same"] <= 5


def test_only_copies_few_rows_and_none(spark):
    check(spark, ["same"] * 30, 4)
    check(spark, ["a", "a", "b"], 5)
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string, shard int")).collect() == []
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    assert len({(r.shard, r.slot) for r in shard_documents(twice, 2).collect()}) == 4


def test_groups_stay_together_where_every_text_has_a_copy(spark):
    spread = check(spark, ["same"] * 60 + [f"copied {i % 60}" for i in range(180)], 6)
    assert spread.pop(b"same") <= 3
    assert sum(n > 1 for n in spread.values()) <= 5 and max(spread.values()) <= 2


def test_copies_leave_a_shard_that_a_large_group_fills(spark):
    spread = check(spark, ["same"] * 90 + [f"copied {i % 20}" for i in range(60)] + [f"text {i}" for i in range(90)], 6)
    assert spread.pop(b"same") <= 4 and max(spread.values()) == 1


def test_every_shard_gives_as_many_as_it_takes():
    wanted = {(0, 1): 5, (1, 2): 3, (2, 0): 9, (2, 1): 1}
    moved, filled = exchanges(wanted, {0: 0, 1: 0, 2: 0, 3: 4})
    assert moved == {(0, 1): 3, (1, 2): 3, (2, 0): 3} and not +filled
    moved, filled = exchanges(wanted, {0: 9, 1: 9, 2: 9})
    assert moved == wanted
    for s in range(3):
        assert sum(n * ((to == s) - (start == s)) for way in (moved, filled) for (start, to), n in way.items()) == 0
