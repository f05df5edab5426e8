"""Quality classifier: ordinal regression on graded documents.

A cumulative-link model gives every text one score: a sum of weights of its hashed
words, of their beginnings and of its shape (capitals, symbols, repetition).  Ordered
thresholds on that score separate the grades, so all grades share the weights.  The
model yields the expected grade and the probability of reaching a grade, by which
documents are selected.  Only features whose texts are graded unlike the average get a
weight, which keeps chance words out.

The model is fitted on a bounded sample of the graded documents (``sample``
rows in hashed order); all documents are scored.

Defined cases: a NULL or empty text has only its shape to be judged by; documents
with a NULL grade are not learned from; without any graded document, or with one
grade only, every document is expected at that grade (the highest, if there is none)
and kept.  Repeated rows are scored alike.  Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import map_texts
from stacksmith.llm.text_hash import chunks, hash_words, slices

BITS = 20  # of a hashed feature
SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum()]
_WORD = np.zeros(256, dtype=bool)
_WORD[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[SYMBOLS] = True
STEMS = (4, 6)  # bytes of a word's beginning that count as features too, for inflected words
SHAPES, STEPS = 3, 8  # kinds of shape features and values of each, hashed below all words


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, with repeats, and the text each belongs to."""
    words, offsets, *stems = hash_words(texts, _WORD, STEMS)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    features = (np.concatenate([words, *stems]) >> np.uint64(64 - BITS)).astype(np.int64)
    features = np.maximum(features, SHAPES * STEPS)  # the lowest numbers are for shapes

    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    letters = np.maximum(1, np.add.reduceat(_WORD[data].astype(np.int64), starts))
    upper = np.add.reduceat(_UPPER[data].astype(np.int64), starts) / letters
    symbols = np.add.reduceat(_SYMBOL[data].astype(np.int64), starts) / letters
    same = np.zeros(len(words), dtype=np.int64)
    if len(words) > 1:
        same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner, weights=same, minlength=len(texts)) / np.maximum(1, counts)
    shape = [
        kind * STEPS + np.minimum(STEPS - 1, (STEPS * share).astype(np.int64))
        for kind, share in enumerate((upper, 2 * symbols, repeats))
    ]
    every = np.arange(len(texts))
    return np.concatenate([features, *shape]), np.concatenate([*[owner] * (1 + len(STEMS)), *[every] * SHAPES])


@dataclass
class OrdinalModel:
    """Weights of the features and the thresholds between neighbouring grades."""

    features: np.ndarray  # sorted numbers of the features that have a weight
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def table(self) -> np.ndarray:
        """Each possible feature's place among the weights, or -1."""
        places = np.full(1 << BITS, -1, dtype=np.int32)
        places[self.features] = np.arange(len(self.features))
        return places

    def reach(self, texts: list[bytes], table: np.ndarray) -> np.ndarray:
        """Per text, the probability of reaching each grade above the lowest."""
        features, owner = text_features(texts)
        at = table[features]
        known = at >= 0
        width = max(1, len(self.features))
        pairs = np.unique(owner[known] * width + at[known])  # a feature counts once
        scores = np.bincount(pairs // width, weights=self.weights[pairs % width], minlength=len(texts))
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _runs(texts: list[str]) -> Iterator[list[bytes]]:
    """Texts in runs small enough to hash at once."""
    for _, run in chunks(texts):
        yield run


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    texts: list[str], graded: np.ndarray, min_texts: int = 3, least_z: float = 3.0, decay: float = 1e-4, steps: int = 300
) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty on the weights, by adaptive gradient steps.

    Features in fewer than ``min_texts`` texts, or whose mean grade is within
    ``least_z`` standard errors of the average, have no weight.
    """
    grades, labels = np.unique(graded, return_inverse=True)
    empty = OrdinalModel(np.empty(0, np.int64), np.empty(0), np.empty(0), grades)
    if len(grades) < 2:
        return empty
    parts, at, centred = [], 0, graded - graded.mean()
    seen, off = np.zeros(1 << BITS, dtype=np.int32), np.zeros(1 << BITS)
    for run in _runs(texts):
        found, of = text_features(run)
        pairs = np.unique(of << BITS | found)
        owner, features = (pairs >> BITS) + at, pairs & ((1 << BITS) - 1)
        np.add.at(seen, features, 1)
        np.add.at(off, features, centred[owner])
        parts.append((owner.astype(np.int32), features.astype(np.int32)))
        at += len(run)
    names = np.flatnonzero((seen >= min_texts) & (np.abs(off) >= least_z * graded.std() * np.sqrt(np.maximum(1, seen))))
    places = OrdinalModel(names, np.empty(0), np.empty(0), grades).table()
    owner = np.concatenate([o[places[f] >= 0] for o, f in parts])
    column = np.concatenate([places[f][places[f] >= 0] for _, f in parts])
    del parts, seen, off

    n, k = len(texts), len(grades) - 1
    share = np.cumsum(np.bincount(labels, minlength=k + 1))[:-1] / n
    first, gaps = np.log(share[0] / (1 - share[0])), np.log(np.maximum(1e-3, np.diff(np.log(share / (1 - share)))))
    params = np.concatenate([np.zeros(len(names)), [first], gaps])  # gaps by their logarithm keep thresholds in order
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, widths = params[: len(names)], np.exp(params[len(names) + 1 :])
        thresholds = params[len(names)] + np.concatenate([[0], np.cumsum(widths)])
        scores = np.bincount(owner, weights=weights[column], minlength=n)
        below = np.ones((n, k + 2))
        below[:, 0] = 0
        below[:, 1:-1] = _logistic(thresholds[None, :] - scores[:, None])
        slope = below * (1 - below)
        chance = np.maximum(1e-12, below[rows, labels + 1] - below[rows, labels])
        high, low = slope[rows, labels + 1] / chance, slope[rows, labels] / chance
        by_text = (high - low) / n  # of the loss by the score
        by_threshold = np.zeros(k + 2)
        np.add.at(by_threshold, labels + 1, -high / n)
        np.add.at(by_threshold, labels, low / n)
        by_threshold = by_threshold[1:-1]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(column, weights=by_text[owner], minlength=len(names)) + decay * weights,
            [tails[0]], tails[1:] * widths,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    thresholds = params[len(names)] + np.concatenate([[0], np.cumsum(np.exp(params[len(names) + 1 :]))])
    return OrdinalModel(names, params[: len(names)], thresholds, grades)


def fit_grades(graded: DataFrame, sample: int = 10_000, text: str = "text", grade: str = "grade") -> OrdinalModel:
    """Fit on at most ``sample`` graded texts, chosen by the hash of their content."""
    rows = (
        graded.filter(F.col(grade).isNotNull())
        .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(grade).cast("int").alias("grade"))
        .withColumn("draw", F.xxhash64("text"))
        .orderBy("draw", "grade")
        .limit(sample)
        .collect()
    )
    return fit([r["text"] for r in rows], np.array([r["grade"] for r in rows], dtype=np.int64))


def grade_documents(
    documents: DataFrame, model: OrdinalModel, least: float = 0.5, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, expected_grade, p_top`` and ``kept``: the top grade is at least as likely as ``least``."""
    id_type = documents.schema[doc].dataType.simpleString()
    grades = model.grades.astype(float) if len(model.grades) else np.array([0.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in chain.from_iterable(slices(b, 1) for b in batches):
            parts = [model.reach(run, table) for _, run in chunks(batch.column(1).to_pylist())]
            reach = np.concatenate(parts) if parts else np.empty((0, len(grades) - 1))
            expected = grades[0] + reach @ np.diff(grades)
            top = reach[:, -1] if len(grades) > 1 else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(expected), pa.array(top), pa.array(top >= least)],
                ["doc_id", "expected_grade", "p_top", "kept"],
            )

    return map_texts(documents.select(doc, text), score, f"doc_id {id_type}, expected_grade double, p_top double, kept boolean")


def select_documents(documents: DataFrame, model: OrdinalModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``documents``, in all their columns, that ``grade_documents`` would keep."""
    place = documents.columns.index(text)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in chain.from_iterable(slices(b, place) for b in batches):
            parts = [model.reach(run, table) for _, run in chunks(batch.column(place).to_pylist())]
            if parts and len(model.grades) > 1:
                batch = batch.filter(pa.array(np.concatenate(parts)[:, -1] >= least))
            yield batch

    return map_texts(documents, choose, documents.schema)


def combined_grade(labels: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Grades 0 to 2 from 0/1 labels: a point for quality and a point for not being toxic."""
    grade = F.col("quality") + (1 - F.col("toxic"))
    return labels.groupBy(F.col(doc).alias("doc_id")).agg(F.min(grade).cast("int").alias("grade"))
