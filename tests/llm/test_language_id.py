import random
import statistics

from linkrank.llm.language_id import fit, identify

SYLLABLES = {"aa": "ka lo mi tu ne".split(), "bb": "éch oux tre ène pa".split(), "cc": "sch ung keit tz ver".split()}


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.choice([6, 40, 300]))]
        rows.append((i, " ".join(words).capitalize(), lang))
    return rows


def test_held_out_languages(spark):
    schema = "doc_id long, text string, lang string"
    network = fit(spark.createDataFrame([*made_up(500, 1), (0, None, "aa"), (1, "", "bb"), (2, "ka lo", None)], schema))
    rows = made_up(150, 2)
    odd = [(200, None, "x"), (201, "", "x"), (202, " 12 ?!", "x"), (None, "kalomi tune " * 9, "x"), (None, "kalomi tune " * 9, "x")]
    found = identify(spark.createDataFrame(rows + odd, schema).repartition(3), network).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert [by_id[i] for i in (200, 201, 202, None)] == ["und", "und", "und", "aa"]
    assert statistics.mean(by_id[i] == lang for i, _, lang in rows) > 0.97


def test_copies_of_one_text_push_out_no_language(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(made_up(400, 1), schema)
    rows = made_up(150, 2)
    for text in ("kalo mitune " * 9, "tune loka " * 9, "mi " * 40):
        copies = spark.range(40_000).selectExpr("id + 1000 AS doc_id", f"'{text}' AS text", "'aa' AS lang")
        found = {r.doc_id: r.lang_pred for r in identify(spark.createDataFrame(rows, schema), fit(docs.union(copies))).collect()}
        for lang in SYLLABLES:
            assert statistics.mean(found[i] == lang for i, _, own in rows if own == lang) > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert fit(docs) is None
    assert [tuple(r) for r in identify(docs, None).collect()] == [(1, "und", 0.0)]
    assert identify(docs.limit(0), None).collect() == []
