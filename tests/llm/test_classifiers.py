"""Language and toxicity models: held-out accuracy on small made-up corpora, and odd rows."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from basketry.llm import language, toxicity

# invented syllables of two languages, and insults made up for the test
SYLLABLES = {"aa": ["ka", "lo", "mi", "tak", "ren"], "bb": ["sch", "eux", "ölt", "ung", "iph"]}
INSULTS = ["grumblefish", "snottwit", "dunderclod"]


def sentence(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(n))


def test_marginals_equal_enumeration():
    r = np.random.default_rng(1)
    potentials, change = r.random((5, 3)) + 0.1, r.random((3, 3)) + 0.1
    want = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = np.ones(3).dot(change[:, path[0]]) * potentials[0, path[0]]
        for t in range(1, 5):
            weight *= change[path[t - 1], path[t]] * potentials[t, path[t]]
        for t, k in enumerate(path):
            want[t, k] += weight
    want /= want.sum(axis=1, keepdims=True)
    assert np.allclose(language.marginals(potentials.copy(), np.array([0, 5]), change), want)


def test_rows_of_long_texts_join_up(monkeypatch):
    r = np.random.default_rng(2)
    potentials, change, lengths = r.random((330, 4)) + 0.1, r.random((4, 4)) + 0.1, np.array([130, 0, 200])
    want = language.marginals(potentials.copy(), lengths, change)
    monkeypatch.setattr(language, "ROW_WORDS", 1000)
    assert np.allclose(language.marginals(potentials.copy(), lengths, change), want)


def test_language_of_held_out_and_mixed_texts(spark):
    r = random.Random(3)
    langs = [r.choice("ab") * 2 for _ in range(200)]
    model = language.fit([sentence(r, x, 30) for x in langs], langs)
    rows = [(i, sentence(r, x, 25) + " " + sentence(r, "bb" if x == "aa" else "aa", 8), x, 0.5) for i, x in enumerate(langs)]
    rows += [(None, None, None, None), (901, "12 !?", None, None), (902, "", "aa", 1.0)]
    got = language.label(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"), model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = got.collect()
    assert np.mean([x["lang_pred"] == x["lang"] for x in found if x["doc_id"] is not None and x["doc_id"] < 900]) > 0.97
    assert all(x["lang_pred"] == "und" and x["score"] == 0 for x in found if x["doc_id"] is None or x["doc_id"] > 900)
    assert language.label(got.limit(0), language.fit([], [])).count() == 0


def test_toxicity_of_held_out_and_misspelled_texts(spark):
    r = random.Random(4)

    def text(toxic, misspell=False):
        words = sentence(r, r.choice(["aa", "bb"]), 50).split()
        for _ in range(3 * toxic):
            word = r.choice(INSULTS)
            words.insert(r.randrange(len(words)), word[:3] + word[3] * 2 + word[3:] if misspell else word)
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(x) for x in labels], [int(x) for x in labels])
    score = lambda texts: model.scores(pa.array(texts, pa.string()))
    assert (score([text(True) for _ in range(50)]) >= 0.5).mean() > 0.95
    assert (score([text(True, misspell=True) for _ in range(50)]) >= 0.5).mean() > 0.8
    assert (score([text(False) for _ in range(50)]) >= 0.5).mean() < 0.05
    rows = [(1, None, 3), (None, "", 4), (2, "!? 12", None)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, predicted int"), model).collect()
    assert [(x["score"], x["predicted"]) for x in got] == [(0, 0)] * 3
    nothing = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.score(nothing, toxicity.fit_on(nothing)).count() == 0


def test_scoring_takes_little_memory_for_many_texts():
    r = random.Random(4)
    texts = pa.array([sentence(r, "aa", 2_000) for _ in range(60)] * 8)
    model = toxicity.Model(np.ones((toxicity.ROWS, 1)), np.array([[0.0, 1.0]]), np.zeros(2))
    tracemalloc.start()
    model.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 5e6 and peak < 100e6
