import random
import re
import statistics

from pyspark.sql import functions as F

from linkrank.llm import outliers, quality


def corpus(spark, n=600):
    """Made-up good texts, and bad ones full of symbols or of one phrase."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(60, 200))]
        bad = i % 4 == 0
        if bad:
            text = [w + rng.choice(["***", "$$", "%|"]) for w in text] if i % 8 else text[:40] + text[:9] * 8
        rows.append((i, " ".join(text).replace("a ", "a.\n"), f"s{i % 3}"))
        labels.append((i, 0 if bad else 1))
    rows += [(n, None, None), (n + 1, "", ""), (n + 2, " \n", "x"), (n + 2, " \n", "x"), (None, "A text without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    odd = [(None, 1), (0, None), (n + 9, 1), (1, 1)]
    return docs, spark.createDataFrame(labels + odd, "doc_id long, quality int"), len(rows)


def test_held_out_labels_are_predicted(spark):
    docs, labels, n = corpus(spark)
    model = quality.fit(docs, labels.where("doc_id % 3 <> 0"))
    scored = quality.score(docs, model, "good")
    assert scored.columns == ["doc_id", "text", "score", "good"]
    assert scored.where("good BETWEEN 0 AND 1").count() == n
    held_out = scored.join(labels.where("doc_id % 3 = 0 AND quality IS NOT NULL"), "doc_id").collect()
    assert statistics.mean((r.good >= 0.3) == (r.quality == 1) for r in held_out) > 0.95
    assert quality.score(docs, model).schema["score"].dataType.simpleString() == "double"


def test_quality_without_labels_or_documents(spark):
    docs, labels, n = corpus(spark, 8)
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels)).collect() == []


def brute(text):
    """The rules' statistics by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated), failed


def test_rule_statistics_and_forest(spark):
    docs, labels, n = corpus(spark)
    rng = random.Random(4)
    odd = [(1000 + i, "".join(rng.choice("ab é\n\t\r*|") for _ in range(rng.choice([5, 60, 300]))), None) for i in range(80)]  # made up to be awkward
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumn("kept", F.lit("clash"))
    rows = outliers.judge(docs, labels).collect()
    assert len(rows) == n + 80
    for r in rows:
        assert (*(r[c] for c in outliers.COLUMNS), r.base_failed) == brute(r.text), r
    bad = {r.doc_id: r.kept for r in rows if r.doc_id is not None and r.doc_id < 600 and not r.base_failed}
    assert statistics.mean(kept for i, kept in bad.items() if i % 4) > 0.97
    assert statistics.mean(kept for i, kept in bad.items() if not i % 4) < 0.2


def test_verdicts_do_not_depend_on_partitions(spark):
    docs, labels, _ = corpus(spark)
    verdicts = [sorted((str(r.doc_id), str(r.text), r.anomaly, r.kept) for r in outliers.judge(docs.repartition(n), labels.repartition(n)).collect()) for n in (1, 3, 8)]
    assert verdicts[0] == verdicts[1] == verdicts[2]


def test_forest_without_labels_keeps_what_passes_the_rules(spark):
    docs, labels, _ = corpus(spark, 40)
    assert all(r.kept != r.base_failed for r in outliers.judge(docs, labels.limit(0)).collect())
    assert outliers.judge(docs.limit(0), labels).collect() == []


def test_all_documents_and_labels_count(spark, monkeypatch):
    monkeypatch.setattr(outliers, "TREES", 5)
    monkeypatch.setattr(outliers, "TREE_ROWS", 8)
    docs, labels, _ = corpus(spark)
    forest, most = outliers.fit(docs, labels)
    texts = docs.where("text IS NOT NULL").toArrow()
    counts = outliers.text_statistics(texts["text"].combine_chunks())
    ok = outliers.passes(counts)
    rows = outliers.rule_features(counts)[ok]
    for path, leaves in zip(forest.path, forest.leaves(rows), strict=True):
        for leaf in set(leaves.tolist()):
            level = (leaf + 1).bit_length() - 1
            assert abs(path[leaf] - level - outliers._expected_path(8 * (leaves == leaf).mean())) < 1e-9
    quality = {r.doc_id: r.quality for r in labels.where("doc_id < 600 AND quality IS NOT NULL").orderBy(F.desc("quality")).collect()}
    scored = [(quality.get(i), s) for i, s in zip(texts["doc_id"].filter(ok).to_pylist(), forest.score(rows), strict=True)]
    share = lambda label, t: statistics.mean(float(s <= t) for q, s in scored if q == label)
    gain = [share(1, t) - share(0, t) for t in outliers.TRIED]
    assert most == max(t for t, g in zip(outliers.TRIED, gain, strict=True) if g >= max(gain) - outliers.SLACK)
