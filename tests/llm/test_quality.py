"""Quality votes: held-out accuracy on made-up texts, vectors by definition, odd rows, held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from basketry.llm import quality, toxicity

WORDS = ["ka", "lomi", "tak", "ren", "the", "of", "Sato", "mire", "und", "élan"]


def text(r, good, n=60):
    """Invented prose; a bad text has stray symbols behind its words, shouts, or says one word again and again."""
    words = [r.choice(WORDS) + r.choice(WORDS) * r.randrange(2) for _ in range(n)]
    if good:
        return " ".join(words)
    return r.choice([lambda: " ".join(w + "$$%" for w in words), lambda: " ".join(words).upper(),
                     lambda: " ".join(words[:1] * n)])()


def test_votes_on_held_out_texts():
    r = random.Random(5)
    labels = [i % 5 > 0 for i in range(400)]
    model = quality.fit([text(r, x) for x in labels], [int(x) for x in labels])
    score = lambda good: model.scores(pa.array([text(r, good) for _ in range(80)], pa.string()))
    assert (score(True) >= quality.GOOD).mean() > 0.95 and (score(False) >= quality.GOOD).mean() < 0.1


def test_votes_equal_plain_search():
    r = random.Random(6)
    texts, labels = [text(r, i % 2 == 0) for i in range(90)], [(i + 1) % 2 for i in range(90)]
    model, asked = quality.fit(texts, labels), [text(r, i % 2 == 0, 5 + i) for i in range(300)]
    vectors = [np.concatenate([x for _, x in quality.term_shares(pa.array(t, pa.string()))]) @ model.projection
               for t in (texts, asked)]
    for vector, got in zip(vectors[1], model.scores(pa.array(asked, pa.string()))):
        near = sorted(((float(vector @ x / np.linalg.norm(vector) / np.linalg.norm(x)), y)
                       for x, y in zip(vectors[0], labels)), reverse=True)[:quality.NEIGHBOURS]
        weights = [max(c, 1e-6) ** quality.SHARPNESS for c, _ in near]
        assert abs(sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights) - got) < 1e-3


def test_shares_count_words_shapes_and_pairs():
    (_, shares), = quality.term_shares(pa.array(["go go Go! 12", "", None, "a"], pa.string()))
    # words go (3, one of them with a mark) and 12; three shapes; three pairs, one of them a repeat
    assert np.allclose(sorted((shares[0] ** 2 * 4)[shares[0] > 0]), [1, 1, 1, 1, 1, 1, 1, 2, 2])
    assert not shares[1:3].any() and (shares[3] > 0).sum() == 2


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (None, "", 1.0), (2, " \n ", None), (3, "a" * 3_000_000, None), (4, "tak ren", None), (4, "tak ren", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    r = random.Random(7)
    got = quality.score(docs, quality.fit([text(r, i % 2) for i in range(40)], [i % 2 for i in range(40)]))
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    found = got.collect()
    assert all(x["score"] == 0 and x["predicted"] == 0 for x in found[:3]) and found[4] == found[5]
    assert all(0 <= x["score"] <= 1 for x in found)
    nothing = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = quality.fit_on(nothing)
    assert quality.score(nothing, model).count() == 0 and {x["score"] for x in quality.score(docs, model).collect()} == {0.0}


def test_labels_of_the_held_out_fold_teach_nothing(spark, tmp_path):
    """Turning all held-out labels round changes no score, for either model."""
    r = random.Random(8)
    docs = [Row(doc_id=i, text=text(r, i % 2)) for i in range(200)]
    spark.createDataFrame(docs).write.parquet(str(tmp_path / "a" / "documents.parquet"))
    spark.createDataFrame(docs).write.parquet(str(tmp_path / "b" / "documents.parquet"))
    held = {i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0}
    for name in "ab":
        value = lambda i: (i + (name == "b" and i in held)) % 2
        spark.createDataFrame([Row(doc_id=i, quality=value(i), toxic=value(i)) for i in range(200)]).write.parquet(
            str(tmp_path / name / "labels.parquet"))
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        a, b = ({x["doc_id"]: tuple(x) for x in scores(spark, str(tmp_path / name)).collect()} for name in "ab")
        assert a == b and {i for i, x in a.items() if x[1]} == held
