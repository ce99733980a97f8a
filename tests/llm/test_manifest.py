"""Merkle manifests against plain Python."""

import hashlib
import zlib

from pyspark.sql import functions as F

from linkrank.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """The root of some leaves, and for each the digests before and after it in each run."""
    proofs, level, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [slice(i, i + 8) for i in range(0, len(level), 8)]
        for run in runs:
            for k, members in enumerate(owners[run]):
                for i in members:
                    proofs[i].append(("".join(level[run][:k]), "".join(level[run][k + 1 :])))
        owners = [sum(owners[run], []) for run in runs]
        level = [h(*level[run]) for run in runs]
    return level[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        ordered = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[lang] = ordered, *tree([leaf(*r) for r in ordered])
    root, above = tree([trees[lang][1] for lang in langs])
    found = []
    for lang, outer in zip(langs, above, strict=True):
        ordered, subroot, inner = trees[lang]
        for row, proof in zip(ordered, inner, strict=True):
            proof, node = proof + outer, leaf(*row)
            if zlib.crc32(str(row[0] if row[0] is not None else "").encode()) % 3 == 0 and row[1] is not None:
                node = leaf(row[0], "".join(c.lower() if c.isascii() else c for c in row[1]), *row[2:])
            for before, after in proof:
                node = h(before, node, after)
            found.append((row[0], leaf(*row), subroot, root, h(*(a + b for a, b in proof)), node, node == root))
    return found


def rows_of(counts):
    texts = ["The Cat", "no capitals", "", None, "ÉCOLE Ünder", "Same\nText", "Long " * 50_000]
    return [(i * 7 % 1000, texts[i % 7], lang, None if i % 5 else "web", i % 3 or None) for lang, n in counts.items() for i in range(n)]


def check(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", F.lit("clash")).withColumn("root", F.lit(1))
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = manifest.audited_documents(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    order = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_groups_of_all_sizes(spark, scratch):
    rows = rows_of({"en": 150, "de": 65, "fr": 8, "é": 1, None: 9, "": 2})
    check(spark, scratch, rows + rows[:20] + [(None, "No id", "en", None, None)] * 2)


def test_one_row_and_none(spark, scratch):
    check(spark, scratch + "/one", rows_of({"en": 1}))
    check(spark, scratch + "/nine", rows_of({"en": 9}))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert manifest.audited_documents(spark, f"{scratch}/none").collect() == []


def test_pairs_as_runs(spark):
    rows = spark.createDataFrame([("g", i, h(str(i)), "kept") for i in range(5)], "g string, i long, leaf string, proof string")
    found = {r.i: r for r in manifest.with_proofs(rows, "g", "i", arity=2).withColumn("to", manifest.folded(F.col("leaf"), F.col("proof"))).collect()}
    a, b = h(h(h("0"), h("1")), h(h("2"), h("3"))), h(h(h("4")))
    assert {r.to for r in found.values()} == {r.root for r in found.values()} == {h(a, b)}
    assert [tuple(p) for p in found[2].proof] == [("", h("3")), (h(h("0"), h("1")), ""), ("", b)]
