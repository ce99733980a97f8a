import random
import re

from linkrank.llm import contamination
from linkrank.llm.contamination import find_items, remove_items

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    out = {}
    for doc_id, text in docs:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for i in range(len(have) - size + 1):
                    if have[i : i + size] == item[k : k + size]:
                        hit |= {*range(i, i + size)}
                        ids.add(str(item_id))
        out[doc_id] = len(have), hit, sorted(ids)
    return out


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    pool = ["a", "b", "é", "d1", "E"]
    text = lambda n: " ".join(rng.choice(pool) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1 + 2 * (i > 3), 4, 6, 9, 14]))) for i in range(2, 12)] + [(12, None), (13, ""), (14, "?!"), (2, "b b b b b b b")]
    docs = [(i, text(rng.choice([0, 1, 3, 30, 90]))) for i in range(60)] + [(60, None), (61, items[4][1]), (62, f"-- {items[5][1]} x {items[5][1]}")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items, 5)
    for size in (contamination.BLOCK_WORDS, 12):  # one block of items, several
        monkeypatch.setattr(contamination, "BLOCK_WORDS", size)
        for row in find_items(df, table, 5).collect():
            hit = {i for s in row.item_spans for i in range(s["from"], s["to"])}
            assert (row.item_words, hit, row.item_ids) == want[row.doc_id], row


def test_removal_keeps_the_rest_of_the_text(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "zéro und so weiter " * 6
    rows = [(1, f"{rest}({item}), {rest}", 9, "x"), (2, item, 9, None), (3, rest, 9, ""), (3, rest, 9, ""), (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, item_ids string")
    items = spark.createDataFrame([(1, item.upper())], "item_id long, text string")
    got = sorted(map(tuple, remove_items(df, items).collect()), key=str)
    cleaned = f"{rest}(), {rest}"
    assert got == sorted([(1, cleaned, len(cleaned), "x"), rows[2], rows[3], rows[4]], key=str)
    assert remove_items(df, items.limit(0)).count() == 5
    assert remove_items(df.limit(0), items).collect() == []


def test_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "one two three four five"), (None, "six seven"), (1, "three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a one two three four b"), (2, "so six seven"), (3, "one two three four five six"), (4, "two three")], "doc_id long, text string")
    found = {r.doc_id: ([(s["from"], s["to"]) for s in r.item_spans], r.item_ids) for r in find_items(docs, items, 4).collect()}
    assert found == {1: ([(1, 5)], []), 2: ([(1, 3)], []), 3: ([(0, 6)], ["1"]), 4: ([], [])}
    assert {r.doc_id: r.text for r in remove_items(docs, items, 4, 0.9).collect()} == {1: "a  b", 2: "so ", 4: "two three"}
