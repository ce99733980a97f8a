import collections
import functools
import math
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from linkrank.llm import language_model
from linkrank.llm.language_model import fit, score
from linkrank.session import checkpoint_dir


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made_up(n, seed=1):
    """Texts in which most words have a usual successor."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        word, text = 0, []
        for _ in range(rng.choice([0, 3, 30])):
            word = (word * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(60)
            text.append(f"W{word}" if rng.random() < 0.97 else f"rare{rng.random()}")
        texts.append(" ".join(text))
    return texts


def test_base_scores_are_exact_and_the_model_is_better(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_SHARE", 2e-3)
    monkeypatch.setattr(language_model, "NGRAM_SHARE", 3e-3)
    texts = [*made_up(300), None, "", " \n", "w1 W1"]
    train = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    model = fit(train)
    counts = collections.Counter(t for text in texts for t in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    fresh = [*made_up(80, 2), None, "never seen", "w1"]
    rows = score(spark.createDataFrame([*enumerate(fresh), (None, "w1")], "doc_id long, text string"), model).collect()
    assert len(rows) == len(fresh) + 1
    for r in rows:
        words = tokens("w1" if r.doc_id is None else fresh[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_each_state_spreads_one_unit_of_probability(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_SHARE", 0)
    monkeypatch.setattr(language_model, "NGRAM_SHARE", 3e-3)
    model = fit(spark.createDataFrame([(t,) for t in made_up(300)], "text string"))
    automaton = model.automaton
    assert automaton.depth.max() == 2
    words = np.arange(len(automaton.words))
    rare = {r.key: r.gain for r in model.rare.collect()}
    for state in range(len(automaton.depth)):
        scores, _ = automaton.step(np.full(len(words), state), words)
        keys, at, histories = automaton.words, state, []
        while at:
            histories, at = [automaton.key[at], *histories], automaton.fail[at]
        for history in histories:
            keys = language_model.joined(np.full(len(words), history), keys)
            scores += [rare.get(int(k), 0) for k in keys.view(np.int64)]
        unknown, _ = automaton.step(np.array([state]), np.array([len(words)]))  # backoff only: one unseen word's share is added below
        rest = 10 ** unknown[0] / (model.tokens + model.distinct + 1)
        assert math.isclose((10**scores).sum() + rest, 1, rel_tol=1e-6), state


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score int")
    assert score(none, fit(none)).collect() == []
    row = score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), fit(none)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)


def test_every_repeated_ngram_counts_wherever_it_is_kept(spark, monkeypatch):
    texts, fresh = made_up(300), [*made_up(80, 2), None, "w1", "w3 w24 never w3 w24 w21"]
    grams = collections.Counter()
    for text in texts:
        words = tokens(text)
        grams.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    total, distinct = sum(n for g, n in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)
    longer = collections.defaultdict(list)
    for g, n in grams.items():
        if len(g) > 1 and n >= 2:
            longer[g[:-1]].append(g)

    @functools.cache
    def probability(g):
        if len(g) == 1:
            return (grams[g] + 1) / (total + distinct + 1)
        if grams[g] >= 2:
            return (grams[g] - 0.5) / grams[g[:-1]]
        return backoff(g[:-1]) * probability(g[1:])

    @functools.cache
    def backoff(history):
        kept = longer[history]
        return (1 - sum(map(probability, kept))) / (1 - sum(probability(g[1:]) for g in kept)) if kept else 1

    want = []
    for text in fresh:
        words = tokens(text)
        want.append(sum(math.log10(probability(tuple(words[max(0, i - 2) : i + 1]))) for i in range(len(words))))
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    docs = spark.createDataFrame(enumerate(fresh), "doc_id long, text string")
    for words, ngrams in ((1e-6, 1e-5), (2e-3, 3e-3), (0.05, 0.05)):  # all in the automaton, some, hardly any
        monkeypatch.setattr(language_model, "WORD_SHARE", words)
        monkeypatch.setattr(language_model, "NGRAM_SHARE", ngrams)
        got = {r.doc_id: r.score for r in score(docs, fit(train)).collect()}
        assert np.allclose([got[i] for i in range(len(fresh))], want, rtol=1e-6), (words, ngrams)


def test_counts_take_no_disk_space_once_the_model_is_there(spark):
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    before = {*folder.iterdir()}
    model = fit(spark.createDataFrame([(t,) for t in made_up(100)], "text string"))
    left = {path.name.rsplit("-", 1)[0] for path in {*folder.iterdir()} - before}
    assert model.rare is not None and "ngrams" in left and not left & {"ngram-counts", "shorter-ngrams"}


def test_equal_rows_are_scored_each_time(spark):
    model = fit(spark.createDataFrame([(t,) for t in made_up(100)], "text string"))
    rows = [(1, "w3 w24 rare"), (1, "w3 w24 rare"), (2, "w3 w24 rare"), (None, None), (None, None)]
    found = score(spark.createDataFrame(rows, "doc_id int, text string").repartition(3), model).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 1), (1, 4), (1, 4), (2, 4)]
    assert len({round(r.score, 9) for r in found if r.doc_id}) == 1


def test_many_groups_of_ngrams_do_not_answer_text_by_text(spark, monkeypatch):
    for share in ("WORD_SHARE", "NGRAM_SHARE"):
        monkeypatch.setattr(language_model, share, 0.05)
    texts = made_up(300)
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(1)
    model, answers, look_up = fit(docs), [], PandasCogroupedOps.applyInArrow
    want = {r.doc_id: (r.n_known, r.base_score, r.score) for r in score(docs, model).collect()}
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", lambda *args: answers.append(look_up(*args)) or answers[-1])
    monkeypatch.setattr(language_model, "LOOKUP_GROUP", 128)
    got = {r.doc_id: (r.n_known, r.base_score, r.score) for r in score(docs, model).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], [want[i] for i in range(len(texts))], rtol=1e-9)
    assert 0 < sum(found.count() for found in answers) < len(texts)


def test_a_long_text_takes_few_steps(spark, monkeypatch):
    monkeypatch.setattr(language_model, "NGRAM_SHARE", 1e-3)
    automaton = fit(spark.createDataFrame([(t,) for t in made_up(300)], "text string")).automaton
    assert automaton.depth.max() == 2
    ((_, hashes, offsets),) = language_model._tokens(pa.array([" ".join(made_up(300, 2)), "", "w3 w24"]))
    words, want = automaton.numbers(hashes), []
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        state = np.zeros(1, np.int64)
        for word in words[start:stop]:
            score, state = automaton.step(state, np.array([word]))
            want.append(score[0])
    steps, step = [], language_model.Automaton.step
    monkeypatch.setattr(language_model.Automaton, "step", lambda *args: steps.append(1) or step(*args))
    assert np.allclose(automaton.traverse(words, offsets), want)
    assert len(want) > 2000 and len(steps) < 100


def test_words_are_told_apart_whatever_their_length():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abAB\x00é漢 \n", [9, 9, 9, 9, 9, 9, 9, 1, 1], k=rng.choice([0, 1, 9, 300]))) for _ in range(500)] + [None]
    hashed, words = {}, {}
    ((_, hashes, offsets),) = language_model._tokens(pa.array(texts))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        for word, value in zip(tokens(text), hashes[start:stop].tolist(), strict=True):
            assert hashed.setdefault(word, value) == value and words.setdefault(value, word) == word
