import os
import random
import re

import pytest

pytest.importorskip("corpus_pipeline")
import corpus_pipeline

from linkrank.llm.similarity import one_of_each_class


def test_one_row_of_each_class_stays(spark):
    text = "a b c d e f g"
    rows = [(5, text, "x"), (3, text.upper(), None), (3, text.upper(), None), (None, text, "y"), (8, "", "z"), (8, "", "z"), (9, None, None), (None, "alone", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], *rows[4:]]))


def test_stages_on_a_small_folder_of_tables(spark, scratch):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item, secret = prose(30), "44a0f5b6efd1d1e39ce85077a264c4ecb29ba073"  # made up for this test
    texts = {i: prose(100) for i in range(200)}
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    texts |= {i: re.sub(" ", "*** ", texts[i]) for i in range(0, 200, 4)}
    texts |= {301: texts[1], 302: f"{texts[1]} more", 303: f"{prose(80)} {item}", 304: f'{prose(80)} token = "{secret}" end', 305: None}
    folder = os.path.join(scratch, "tables")
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert len(corpus_pipeline.STAGES) in (4, 5)
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {0, 4, 100, 301, 302} & set(rows) and {1, 2, 3, 303, 304} <= set(rows)
    assert item not in rows[303].text and secret not in rows[304].text
    assert rows[2].text == texts[2] and rows[2].n_tokens == len(rows[2].token_ids) > 90
