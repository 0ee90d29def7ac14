"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean over the vectors of its character n-grams and of the word itself,
so a misspelling that was never seen shares most of its vector with the word it imitates.  A
text is the mean of its words' vectors, and a linear softmax over that mean gives the score.
Vectors and softmax are trained jointly.

The model is fitted on a sample of labelled documents, whose size the parameters below bound.
Scoring reads every text whole, in one pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import subwords
from .samples import held_out_fold, labelled_documents, sampled_texts
from .storage import documents

# The training sample: documents of each label, and the longest text among them in bytes.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_BYTES = 20_000
GRAMS = (3, 4, 5)
ROWS = 1 << 18
WIDTH = 4
STEPS = 60
RATE = 0.6
# Texts' means are scaled up before the softmax: a few words in a hundred decide.
SCALE = 30
# Every text counts as holding so many neutral words more, which steadies short ones.
NEUTRAL_WORDS = 10
# Standard errors by which a subword must differ between the classes to start off zero.
DOUBT = 2.5
# Weight of clean texts when the border between the classes is set: most texts are clean.
CLEAN_WEIGHT = 0.9


class Model:
    """Subword vectors with a softmax over two classes, both trained by ``fit``."""

    def __init__(self, vectors: np.ndarray, classes: np.ndarray, bias: np.ndarray):
        # the mean over a text is linear, so each subword counts with one number
        self.weight = vectors @ (classes[:, 1] - classes[:, 0])
        self.bias = float(bias[1] - bias[0])

    def scores(self, column: pa.Array) -> np.ndarray:
        found = []
        for _, number, words, rows, first in subwords.word_slices(column, GRAMS, ROWS):
            total = np.zeros(len(words))
            if len(first):
                word = np.add.reduceat(self.weight[rows], first) / np.diff(np.append(first, len(rows)))
                total = np.bincount(np.repeat(np.arange(len(words)), words), word[number], len(words))
            found.append(np.where(words > 0, total / (words + NEUTRAL_WORDS) + self.bias, -np.inf))
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-np.concatenate(found))) if found else np.zeros(0)


def fit(texts: list[str], labels: list[int], seed: int = 0) -> Model:
    """Train vectors and softmax jointly on texts labelled 0 or 1.

    Words of a single text teach nothing about others and are left out.  Plain gradient steps
    with momentum move a subword by how much it matters over all texts, so rare ones stay put.
    """
    random = np.random.default_rng(seed)
    found = [(row, *rest) for row, *rest in subwords.word_slices(pa.array(texts, pa.string()), GRAMS, ROWS, whole=True)]
    if not found or not len(found[0][-1]):
        return Model(np.zeros((ROWS, WIDTH)), np.zeros((WIDTH, 2)), np.array([1.0, 0.0]))
    _, number, words, rows, first = found[0]
    text = np.repeat(np.arange(len(words)), words)
    pairs, counts = np.unique(text * len(first) + number, return_counts=True)
    text, number = pairs // len(first), pairs % len(first)
    common = np.bincount(number, minlength=len(first)) > 1
    share = (SCALE * counts / (words[text] + NEUTRAL_WORDS)).astype(np.float32)[:, None]
    size = np.diff(np.append(first, len(rows)))
    keep = common[number]
    text, number, share = text[keep], (np.cumsum(common) - 1)[number[keep]], share[keep]
    rows, size = rows[np.repeat(common, size)], size[common]
    first = np.cumsum(size) - size
    size = size.astype(np.float32)[:, None]
    by_text, by_word, by_row = map(subwords.runs_of, (text, number, rows))
    owner = np.repeat(np.arange(len(first)), size[:, 0].astype(int))[by_row[0]]

    wanted = np.eye(2, dtype=np.float32)[np.array(labels, int)]
    weight = (np.array([0.5, 0.5]) / wanted.sum(axis=0).clip(1))[np.array(labels, int)][:, None].astype(np.float32)
    vectors = random.normal(0, 0.01, (ROWS, WIDTH)).astype(np.float32)
    classes = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    # start one direction from how much oftener each subword is in texts of one class
    texts_of = np.array([np.bincount(number, wanted[text, label], len(common)) for label in (0, 1)])[:, :len(first)]
    seen = np.array([np.bincount(rows, np.repeat(x, size[:, 0].astype(int)), ROWS) for x in texts_of]) + 0.5
    odds = np.log(seen[1] / (wanted[:, 1].sum() + 1)) - np.log(seen[0] / (wanted[:, 0].sum() + 1))
    clear = np.abs(odds) - DOUBT * np.sqrt((1 / seen).sum(axis=0))
    vectors[:, 0] = np.sign(odds) * np.maximum(clear, 0)
    classes[0] = -1, 1
    bias = np.zeros(2, np.float32)
    speed = [np.zeros_like(x) for x in (vectors, classes, bias)]
    rate, before = RATE, np.inf
    for _ in range(STEPS if len(first) else 0):
        word = np.add.reduceat(vectors[rows], first, axis=0) / size
        mean = subwords.sums_by(word[number] * share, *by_text, len(wanted))
        logits = mean @ classes + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        loss = float((-np.log((odds * wanted).sum(axis=1) + 1e-9) * weight[:, 0]).sum())
        if loss > 1.2 * before:  # overshot: go on from here with smaller steps
            rate /= 2
            speed = [np.zeros_like(x) for x in speed]
        before = loss
        error = (odds - wanted) * weight
        back = subwords.sums_by((error @ classes.T)[text] * share, *by_word, len(first)) / size
        spread = np.zeros_like(vectors)
        spread[by_row[2]] = np.add.reduceat(back[owner], by_row[1], axis=0)
        for values, slope, moved in zip((vectors, classes, bias), (spread, mean.T @ error, error.sum(axis=0)), speed):
            moved *= 0.9
            moved -= rate * slope
            values += moved
    word = np.add.reduceat(vectors[rows], first, axis=0) / size if len(first) else vectors[:0]
    mean = subwords.sums_by(word[number] * share, *by_text, len(wanted))
    side = mean @ (classes[:, 1] - classes[:, 0])
    return Model(vectors * SCALE, classes, np.array([0.0, -_border(side, wanted)]))


def _border(side: np.ndarray, wanted: np.ndarray) -> float:
    """The value between texts of both classes with the fewest weighted errors on either side."""
    order = np.argsort(side)
    costs = wanted[order] / wanted.sum(axis=0).clip(1) * [CLEAN_WEIGHT, 1 - CLEAN_WEIGHT]
    errors = np.cumsum(costs[:, 1]) + costs[:, 0].sum() - np.cumsum(costs[:, 0])
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    low, high = side[order[best[0]]], side[order[min(best[-1] + 1, len(side) - 1)]]
    return float(low + high) / 2


def fit_on(labelled: DataFrame) -> Model:
    """Fit on a bounded, repeatable sample of ``labelled`` (``doc_id, text, toxic``).

    At most ``SAMPLE_DOCUMENTS`` documents of each label are taken, of at most ``SAMPLE_BYTES``
    bytes each.  Rows without label or text are left out; without any row no text is toxic.
    """
    return fit(*sampled_texts(labelled, "toxic", SAMPLE_DOCUMENTS, SAMPLE_BYTES))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (higher: toxic likelier), and ``predicted``, 1 from 0.5 on.

    Only ``text`` is read.  Null texts and texts without letters score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                  [*batch.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, score double, predicted int")


def labelled(spark: SparkSession, base: str, docs: DataFrame) -> DataFrame:
    """``docs`` with a toxicity label, thinned to a few times the training sample."""
    return labelled_documents(spark, base, docs, "toxic", SAMPLE_DOCUMENTS)


def toxicity_scores(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Toxicity of every document; labels of one fold of the ids are held out of training."""
    docs = documents(spark, base, "doc_id", "text").withColumn("held_out", held_out_fold("doc_id", folds))
    model = fit_on(labelled(spark, base, docs.where("not held_out")))
    return score(docs, model).select("doc_id", "held_out", "score", "predicted")
