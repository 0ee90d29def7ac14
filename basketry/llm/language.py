"""Language of documents, word by word, by a linear-chain conditional random field.

Each word scores every language by its affixes, character n-grams and its entry in the learned
lexicon; learned transitions say how often the language changes from one word to the next.
The forward-backward algorithm turns both into each word's probability of being in a language,
so a word that several languages share takes the language of its surroundings, and text that
switches languages keeps its parts apart.  A document's language is the one with most words.

The model is fitted on a bounded sample of documents.  Labelling reads every text whole, in one
pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import subwords
from .storage import documents

# The training sample: documents of each language, and the longest text among them in bytes.
SAMPLE_DOCUMENTS = 400
SAMPLE_BYTES = 20_000
# Training sequences: so many words of one document, then as many of another.
RUN_WORDS = 12
SEQUENCES = 4_000
GRAMS = (2, 3, 4)
ROWS = 1 << 16
STEPS = 40
RATE = 0.2
# Long texts are cut into rows of so many words, which are computed side by side.
ROW_WORDS = 64


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def marginals(potentials: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Each word's label probabilities, for texts whose words follow one another in ``potentials``.

    ``potentials`` holds positive label weights by word, ``lengths`` the words of each text and
    ``change`` positive weights from one label to the next.  Texts are cut into rows; the product
    of a row's matrices carries the sums past it, so the result equals that of whole texts.
    """
    labels = potentials.shape[1]
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return potentials
    per = -(-lengths // ROW_WORDS)
    row_text = np.repeat(np.arange(len(lengths)), per)
    within = np.arange(len(row_text)) - np.repeat(np.cumsum(per) - per, per)
    starts = np.repeat(np.cumsum(lengths) - lengths, per) + within * ROW_WORDS
    sizes = np.minimum(np.repeat(lengths, per) - within * ROW_WORDS, ROW_WORDS)
    steps = min(ROW_WORDS, int(sizes.max()))
    by_size = np.argsort(-sizes, kind="stable")  # rows that still have words come first
    starts, open_rows = starts[by_size], [int((sizes > t).sum()) for t in range(steps)]

    passed = np.tile(np.eye(labels), (len(starts), 1, 1))
    if per.max() > 1:
        for t, n in enumerate(open_rows):
            passed[:n] = _scaled((passed[:n] @ change) * potentials[starts[:n] + t][:, None, :])
    place = np.empty(len(starts), int)
    place[by_size] = np.arange(len(starts))
    before, after = np.ones((len(starts), labels)), np.ones((len(starts), labels))
    first = np.cumsum(per) - per
    for k in range(1, int(per.max())):
        more = np.flatnonzero(per > k)
        a, b = place[first[more] + k - 1], place[first[more] + k]
        before[b] = _scaled(np.einsum("ni,nij->nj", before[a], passed[a]))
        a, b = place[first[more] + per[more] - k - 1], place[first[more] + per[more] - k]
        after[a] = _scaled(np.einsum("nij,nj->ni", passed[b], after[b]))

    forward = np.empty_like(potentials)
    for t, n in enumerate(open_rows):
        before[:n] = _scaled((before[:n] @ change) * potentials[starts[:n] + t])
        forward[starts[:n] + t] = before[:n]
    for t in reversed(range(steps)):
        n = open_rows[t]
        at = starts[:n] + t
        forward[at] *= after[:n]
        after[:n] = _scaled((after[:n] * potentials[at]) @ change.T)
    return _scaled(forward)


class Model:
    """Label weights by feature, and label changes."""

    def __init__(self, labels: list[str], weights: np.ndarray, change: np.ndarray):
        self.labels, self.weights, self.change = labels, weights, change

    def words(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Label weights of distinct words."""
        if not len(first):
            return np.zeros((0, len(self.labels)))
        total = np.add.reduceat(self.weights[rows], first, axis=0)
        return np.exp(np.clip(total - total.max(axis=1, keepdims=True), -50, 0))

    def shares(self, column: pa.Array) -> np.ndarray:
        """Of each text, the expected share of its words in each language; 0 without words."""
        found = [np.zeros((0, len(self.labels)))]
        for _, number, words, rows, first in subwords.word_slices(column, GRAMS, ROWS):
            likely = marginals(self.words(rows, first)[number], words, np.exp(self.change))
            total = np.zeros((len(words), len(self.labels)))
            some = words > 0
            if some.any():
                total[some] = np.add.reduceat(likely, (np.cumsum(words) - words)[some], axis=0)
            found.append(total / np.maximum(words, 1)[:, None])
        return np.concatenate(found)


def fit(texts: list[str], languages: list[str], seed: int = 0) -> Model:
    """Maximise the likelihood of sequences that join words of two documents each."""
    labels = sorted(set(languages))
    if not labels:
        return Model(labels, np.zeros((ROWS, 0)), np.zeros((0, 0)))
    random = np.random.default_rng(seed)
    (_, number, words, rows, first), *_ = subwords.word_slices(pa.array(texts, pa.string()), GRAMS, ROWS, whole=True)
    usable, begin = np.flatnonzero(words > 0), np.cumsum(words) - words
    own = np.array([labels.index(x) for x in languages])
    if not len(usable):
        return Model(labels, np.zeros((ROWS, len(labels))), np.zeros((len(labels),) * 2))
    # an even choice of languages, then of their documents
    by_label = [usable[own[usable] == k] for k in range(len(labels))]
    by_label = [x for x in by_label if len(x)]
    pick = np.array([random.choice(by_label[random.integers(len(by_label))]) for _ in range(2 * SEQUENCES)])
    at = begin[pick] + (random.random(len(pick)) * np.maximum(words[pick] - RUN_WORDS, 1)).astype(int)
    place = np.minimum(at[:, None] + np.arange(RUN_WORDS), (begin + words - 1)[pick][:, None]).ravel()
    truth = np.eye(len(labels))[np.repeat(own[pick], RUN_WORDS)]
    used, number = np.unique(number[place], return_inverse=True)
    sizes = np.diff(np.append(first, len(rows)))
    keep = np.zeros(len(first), bool)
    keep[used] = True
    rows, sizes = rows[np.repeat(keep, sizes)], sizes[used]
    first = np.cumsum(sizes) - sizes
    by_word, by_row = subwords.runs_of(number), subwords.runs_of(rows)
    owner = np.repeat(np.arange(len(first)), sizes)
    lengths = np.full(SEQUENCES, 2 * RUN_WORDS)
    inner = np.arange(len(truth)) % (2 * RUN_WORDS) > 0

    weights, change = subwords.Adam(np.zeros((ROWS, len(labels))), RATE), subwords.Adam(np.eye(len(labels)), RATE)
    model = Model(labels, weights.values, change.values)
    for _ in range(STEPS):
        potentials, moves = model.words(rows, first)[number], np.exp(change.values)
        likely = marginals(potentials, lengths, moves)
        slope = subwords.sums_by(likely - truth, *by_word, len(first)) / len(truth)
        weights.step(subwords.sums_by(slope[owner], *by_row, ROWS) + 1e-6 * weights.values)
        # expected changes, from the probabilities of neighbouring words given the first of them
        left, right = np.flatnonzero(inner) - 1, np.flatnonzero(inner)
        pair = likely[left][:, :, None] * moves * (likely[right] / np.maximum(likely[left] @ moves, 1e-12))[:, None, :]
        pair = _scaled(pair)
        seen = np.einsum("ni,nj->ij", truth[left], truth[right])
        change.step((pair.sum(axis=0) - seen) / len(truth) + 1e-4 * change.values)
    return model


def fit_on(docs: DataFrame) -> Model:
    """Fit on a bounded, repeatable sample of ``docs`` (``doc_id, text, lang``).

    At most ``SAMPLE_DOCUMENTS`` documents of each language are taken, of at most ``SAMPLE_BYTES``
    bytes each.  Rows without text or language are left out.
    """
    usable = docs.where(f"lang is not null and octet_length(text) between 1 and {SAMPLE_BYTES}")
    rows = []
    for language in sorted(x[0] for x in usable.select("lang").distinct().collect()):
        rows += (usable.where(F.col("lang") == language).select("text", "lang", F.xxhash64("doc_id", "text").alias("turn"))
                 .orderBy("turn", "text").limit(SAMPLE_DOCUMENTS).collect())
    return fit([x["text"] for x in rows], [x["lang"] for x in rows])


def label(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words in that language.

    Only ``text`` is read.  Texts that are null or have no letter are ``und`` with score 0, as is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "_letters").withColumn(
        "_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = shared.value.shares(batch.column("text"))
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & (shares.sum(axis=1) > 0)
            best = shares.argmax(axis=1) if shares.shape[1] else np.zeros(len(shares), int)
            names = [shared.value.labels[k] if ok else "und" for k, ok in zip(best.tolist(), known.tolist())]
            score = np.where(known, shares.max(axis=1, initial=0), 0.0).clip(0, 1)
            kept = batch.drop_columns(["_letters"])
            yield pa.record_batch([*kept.columns, pa.array(names, pa.string()), pa.array(score)],
                                  [*kept.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_letters")
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str, folds: int = 4, fold: int = 2) -> DataFrame:
    """The language of every document; one fold of the ids is held out of training."""
    docs = documents(spark, base, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    model = fit_on(docs.where(~held_out))
    return label(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
