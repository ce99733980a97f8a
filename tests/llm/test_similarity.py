import random
import re

from linkrank.llm.similarity import similar_documents


def classes(docs, size=5, threshold=80):
    """Every pair of sets compared, then union-find."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        sets.append(set(runs))
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), lowest[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets, strict=True)))


def test_classes_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "x-y", "Z."]
    passage = [rng.choice(words) for _ in range(60)]
    docs = ["", None, "  \n", "one two", "ONE  two", "one two three", "\t"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([4, 5, 6, 30, 80, 200]))]
        if rng.random() < 0.5:
            base += passage
        docs.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4, 9])):  # chains of edits, at and around the threshold
            base = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                base[rng.randrange(len(base))] = rng.choice(words)
            docs.append(" ".join(base[: len(base) - rng.choice([0, 0, 3])]))
    rng.shuffle(docs)
    docs = list(enumerate(docs, 10))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == classes(docs)
    assert sorted(tuple(r) for r in similar_documents(df, 2, 60).collect()) == classes(docs, 2, 60)


def test_large_family_of_texts_around_one_original(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    original = [rng.choice(words) for _ in range(90)]
    docs = []
    for _ in range(420):  # from copies to texts that share little more than an original; some of these have near copies too
        text = list(original)
        change = rng.choice(["replace", "replace", "insert", "delete"])
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(text))
            text[at : at + (change != "insert")] = [] if change == "delete" else [rng.choice(words)]
        for _ in range(rng.choice([1, 1, 1, 3])):
            docs.append(" ".join(text))
            text[rng.randrange(len(text))] = rng.choice(words)
    docs = list(enumerate(docs))
    expected = classes(docs)
    assert len({c for _, _, c in expected}) > 50
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == expected


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string, node int, shingle string"
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(7, "a b c d e f", 1, None), (7, "a b c d e f", 1, None), (None, "A b c d e f", 2, ""), (3, None, 3, "x"), (None, "alone", 4, "")]
    found = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(7, 2, 7), (7, 2, 7), (None, 2, 7), (3, 0, 3), (None, 1, None)]))
