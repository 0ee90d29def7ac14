"""Quality scores by votes of the most similar labelled documents.

A document is described by how often it uses its words, the shapes of its words (letter case,
digits, punctuation) and pairs of neighbouring shapes.  Truncated singular vectors of a labelled
sample turn these counts into a short latent-semantic vector.  The vectors of the sample are sent to
all tasks, which compute the exact cosine of each document with every one of them, a block of
documents at a time.  The nearest labelled documents vote, weighted by their similarity.

Only the fit uses a sample, whose size the parameters below bound.  Scoring reads every text whole,
in one pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import tokens
from .samples import held_out_fold, labelled_documents, sampled_texts
from .storage import documents

# The labelled sample: documents of each label, and the longest text among them in bytes.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_BYTES = 20_000
# Hashed terms of a document, and the length of its latent vector.
TERMS = 1 << 13
DIMENSIONS = 48
NEIGHBOURS = 25
# Similarities are raised to this power before they weigh a vote.
SHARPNESS = 8
# Scores from here on count as good: a text is rejected only if most of its neighbours are bad.
GOOD = 0.3
# Documents whose vectors are computed together.
BLOCK = 256

# Letters keep only their case, digits only that they are digits; other ASCII characters stay.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's shape, in which a run of equal characters counts as one."""
    shape = _SHAPE[data]
    kept = np.ones(len(data) + 1, bool)
    kept[1:-1] = shape[1:] != shape[:-1]
    kept[starts] = True
    at = np.cumsum(kept) - kept
    # an end inside a run of kept characters belongs to the next word's first one
    return tokens.hash_runs(shape[kept[:-1]], at[starts], at[ends - 1] + kept[ends - 1])


def term_shares(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, shares)`` for blocks of texts: the square roots of the terms' shares in each text.

    Every text with words has the same length in this space, whatever its size.
    """
    for row, data, at in tokens.slices(column):
        starts, ends, words = tokens.word_spans(data, at)
        number = np.repeat(np.arange(len(words)), words)
        word, shape = tokens.hash_runs(tokens.fold(data), starts, ends), _shapes(data, starts, ends)
        next_to = np.flatnonzero(number[1:] == number[:-1])
        with np.errstate(over="ignore"):
            pair = tokens.mix(shape[next_to] * np.uint64(3) + shape[next_to + 1], 1)
        pair[word[next_to] == word[next_to + 1]] = 1  # a repeated word, whatever its shape
        found = [(number, tokens.mix(word, 2)), (number, tokens.mix(shape, 3)), (number[next_to], tokens.mix(pair, 4))]
        for first in range(0, len(words), BLOCK):
            size = words[first:first + BLOCK]
            counts = np.zeros(len(size) * TERMS)
            for text, term in found:
                a, b = np.searchsorted(text, [first, first + len(size)])
                cell = (text[a:b] - first) * TERMS + (term[a:b] % np.uint64(TERMS)).astype(np.int64)
                counts += np.bincount(cell, minlength=len(counts))
            yield row + first, np.sqrt(counts.reshape(-1, TERMS) / size.clip(1)[:, None]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True)).clip(1e-9)


class Model:
    """A projection to latent vectors, and the vectors and labels of the sample."""

    def __init__(self, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.projection, self.vectors, self.labels = projection, vectors, labels

    def scores(self, column: pa.Array) -> np.ndarray:
        """The weighted share of good ones among each text's neighbours; 0 for a text without words."""
        found = np.zeros(len(column))
        near = min(NEIGHBOURS, len(self.labels))
        for first, shares in term_shares(column) if near else ():
            cosine = _unit(shares @ self.projection) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.take_along_axis(cosine, best, axis=1).clip(1e-6) ** SHARPNESS
            score = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
            found[first:first + len(shares)] = np.where(shares.any(axis=1), score, 0).clip(0, 1)
        return found


def fit(texts: list[str], labels: list[int]) -> Model:
    """Latent-semantic vectors of texts labelled 0 (bad) or 1 (good)."""
    found = [shares for _, shares in term_shares(pa.array(texts, pa.string()))]
    shares = np.concatenate(found) if found else np.zeros((0, TERMS), np.float32)
    usable = shares.any(axis=1)
    shares, labels = shares[usable], np.array(labels, np.float32)[usable]
    if not len(shares):
        return Model(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    rarity = np.log(1 + len(shares) / (1 + (shares > 0).sum(axis=0))).astype(np.float32)
    weighted = shares * rarity
    # the leading right singular vectors, from the small matrix of inner products between texts
    size, left = np.linalg.eigh((weighted @ weighted.T).astype(np.float64))
    lead = np.argsort(-size)[:DIMENSIONS]
    lead = lead[size[lead] > 1e-9 * max(size.max(), 1e-9)]
    right = (weighted.T @ left[:, lead].astype(np.float32)) / np.sqrt(size[lead]).astype(np.float32)
    projection = rarity[:, None] * right
    return Model(projection, _unit(shares @ projection), labels)


def fit_on(labelled: DataFrame) -> Model:
    """Fit on a bounded, repeatable sample of ``labelled`` (``doc_id, text, quality``).

    At most ``SAMPLE_DOCUMENTS`` documents of each label are taken, of at most ``SAMPLE_BYTES``
    bytes each.  Rows without label or text are left out; without any row every text scores 0.
    """
    return fit(*sampled_texts(labelled, "quality", SAMPLE_DOCUMENTS, SAMPLE_BYTES))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (higher: good likelier), and ``predicted``, 1 from ``GOOD`` on.

    Only ``text`` is read.  Null texts and texts without words score 0; equal texts score alike.
    Columns of the input that are named ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(found), pa.array((found >= GOOD).astype(np.int32))],
                                  [*batch.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, score double, predicted int")


def quality_scores(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Quality of every document; labels of one fold of the ids are held out of training."""
    docs = documents(spark, base, "doc_id", "text").withColumn("held_out", held_out_fold("doc_id", folds))
    model = fit_on(labelled_documents(spark, base, docs.where("not held_out"), "quality", SAMPLE_DOCUMENTS))
    return score(docs, model).select("doc_id", "held_out", "score", "predicted")
