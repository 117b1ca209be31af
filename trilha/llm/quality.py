"""A quality classifier: logistic regression over hashed word n-grams.

A text's features are its words, pairs of adjacent words, runs of punctuation and digits, and pairs of
such runs, hashed into BUCKETS buckets. A feature that occurs n times counts sqrt(n), and a text's
features have length one together. A word equal to the one before it counts as a repeat, whatever it says.

Weights are learnt with follow-the-regularised-leader updates, one text at a time, which leaves most
of them at exactly zero. Scoring sums the weights of a text's features, a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import LETTERS, WORD, hash_words, mix, small_batches

BUCKETS = 1 << 20
SAMPLE_TEXTS = 12_000  # most labelled texts that a model learns from
REPLAYED_FEATURES = 12_000_000  # most features held for further passes; later texts are learnt from once
PASSES = 5
STEP, SMOOTHING, LASSO, RIDGE = 0.5, 1.0, 0.1, 1.0  # of the updates
_REPEAT = np.uint64(7)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of the texts, in no particular order: which text it is in, and its bucket."""
    owners, buckets = [], []
    for salt, characters in ((np.uint64(1), LETTERS), (np.uint64(2), WORD & ~LETTERS)):
        words, at = hash_words(texts, characters)
        owner = np.repeat(np.arange(len(texts)), np.diff(at))
        adjacent = owner[1:] == owner[:-1]
        if characters is LETTERS:
            words[1:][adjacent & (words[1:] == words[:-1])] = _REPEAT
        pairs = mix(words[:-1] * np.uint64(3) + words[1:] + np.uint64(10) * salt)[adjacent]
        owners += [owner, owner[1:][adjacent]]
        buckets += [mix(words + salt), pairs]
    return np.concatenate(owners), (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64)


class Learner:
    """Follow the regularised leader, with a step size of its own for every feature."""

    def __init__(self) -> None:
        self.pull, self.squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last one is the intercept

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - LASSO, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[at])) / STEP + RIDGE)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, before = self.weights(features), self.squares[features]
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        after = before + gradient * gradient
        self.pull[features] += gradient - (np.sqrt(after) - np.sqrt(before)) / STEP * weights
        self.squares[features] = after


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features and their values, the intercept included."""
    owners, buckets = ngram_buckets(texts)
    totals = np.bincount(owners, minlength=len(texts))
    keys, counts = np.unique(owners * BUCKETS + buckets, return_counts=True)
    at = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
    for i in range(len(texts)):
        own = slice(at[i], at[i + 1])
        yield np.append(keys[own] - i * BUCKETS, BUCKETS).astype(np.int32), np.append(np.sqrt(counts[own] / max(1, totals[i])), 1).astype(np.float32)


def fit(batches: Iterable[pa.RecordBatch]) -> Learner:
    """Learn from rows of text and label (0 or 1), in their order."""
    learner, held, size = Learner(), [], 0
    for batch in small_batches(batches, 200):
        for (features, values), label in zip(_examples(batch["text"]), batch["label"].to_pylist()):
            learner.learn(features, values, label)
            if size + len(features) <= REPLAYED_FEATURES:
                held.append((features, values, label))
                size += len(features)
    for _ in range(PASSES - 1):
        for example in held:
            learner.learn(*example)
    return learner


@dataclass
class QualityModel:
    buckets: np.ndarray  # sorted, those with a weight
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability, for each text, that its label is 1."""
        owners, buckets = ngram_buckets(texts)
        totals = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        place = np.full(BUCKETS, -1, np.int32)
        place[self.buckets] = np.arange(len(self.buckets))
        at = place[buckets]
        known = np.flatnonzero(at >= 0)
        keys, counts = np.unique(owners[known] * BUCKETS + at[known], return_counts=True)
        owner, at = np.divmod(keys, BUCKETS)
        sums = np.bincount(owner, self.weights[at] * np.sqrt(counts / totals[owner]), minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -30, 30)))


def train(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """Fit on at most SAMPLE_TEXTS labelled texts, picked and ordered by a hash of the id.

    labels has the id column and label_column (0 or 1; rows with a null are ignored); usable, an
    expression over the id column, says which rows may be learnt from. Null texts count as empty.
    Without any labelled text, every text scores 0.5. The sample is learnt from in a single task, which
    holds the weights, one batch of texts and at most REPLAYED_FEATURES features.
    """
    known = labels.where(F.col(label_column).isNotNull())
    known = known.where(usable) if usable is not None else known
    order = [F.xxhash64("id"), "id", "label"]
    picked = known.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).orderBy(*order).limit(SAMPLE_TEXTS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(picked), "id")  # at most SAMPLE_TEXTS rows

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = fit(batches).weights(slice(None))
        used = np.append(np.flatnonzero(weights[:-1]), BUCKETS)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "weight": pa.array(weights[used])})

    ordered = rows.repartition(1).sortWithinPartitions(*order, "text").select("text", "label")
    fitted = ordered.mapInArrow(learn, "bucket long, weight double").toPandas()  # at most BUCKETS + 1 rows
    if fitted.empty:
        return QualityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    return QualityModel(fitted["bucket"].to_numpy()[:-1], fitted["weight"].to_numpy()[:-1], float(fitted["weight"].iloc[-1]))


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and score (0 to 1) of every row; a null text scores as an empty one."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], [id_column, "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {id_type}, score double")
