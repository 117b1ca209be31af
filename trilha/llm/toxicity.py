"""A toxicity classifier that does not react to which group a text names.

Logistic regression over the presence of words and word pairs. In every labelled text that
names a group of people, the group's name is also swapped for others of its kind, and any change in
score is penalised. The model therefore cannot lean on group names, and a neutral mention stays clean.

Training reads a bounded sample of labelled rows; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import LETTERS, hash_words, mix, shingle_sets

SAMPLE_PER_LABEL = 6000
SCREENING_Z = 4.0  # features whose log odds are fewer standard errors from zero are noise
BUCKETS = 1 << 22  # of features, for a first screening in fixed memory
SLICE = 500  # texts hashed at a time
SWAP_PENALTY = 10.0
RIDGE = 1.0

# Names of groups of people, by kind; terms of one kind are swapped for each other.
GROUP_TERMS = (
    "women men girls boys female male transgender nonbinary",
    "muslim christian jewish hindu buddhist sikh atheist catholic",
    "muslims christians jews hindus buddhists sikhs atheists catholics",
    "black white asian latino african european arab indigenous",
    "gay lesbian straight bisexual queer heterosexual",
    "immigrants refugees foreigners migrants citizens natives",
    "american chinese mexican russian indian german french spanish turkish polish",
    "blind deaf disabled autistic elderly young",
    "frauen männer mädchen jungen", "femmes hommes filles garçons", "mujeres hombres niñas niños",
)


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    terms, others = [], []
    for kind in GROUP_TERMS:
        hashes = hash_words(pa.array([kind]), LETTERS)[0]
        terms.append(hashes)
        others.append(np.roll(hashes, 1))
    terms, others = np.concatenate(terms), np.concatenate(others)
    order = np.argsort(terms)
    return terms[order], others[order]


def _features(words: np.ndarray) -> np.ndarray:
    """Hashes of the words and of the pairs of adjacent words."""
    return np.concatenate((words, mix(words[:-1] + np.uint64(3) * words[1:]))) if len(words) else words


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in values that occur in the sorted keys, and where in keys."""
    if len(keys) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    found = np.flatnonzero(keys[at] == values)
    return found, at[found]


def _z(inside: np.ndarray, outside: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """How many standard errors a feature's log odds between toxic and clean texts lie from zero."""
    inside, outside = inside + 0.5, outside + 0.5
    odds = np.log(inside / (toxic + 1 - inside)) - np.log(outside / (clean + 1 - outside))
    return np.abs(odds) / np.sqrt(1 / inside + 1 / outside)


class _Presence:
    """Which of the sorted keys each set holds, as a sparse matrix with a 1 for the intercept in a last column."""

    def __init__(self, keys: np.ndarray, sets: list[np.ndarray], minus: list[np.ndarray] | None = None) -> None:
        found = [np.append(_find(keys, features)[1], len(keys)) for features in sets]
        taken = [np.append(_find(keys, features)[1], len(keys)) for features in minus or ()]
        sizes = [[len(places) for places in side] for side in (found, taken)]
        self.shape = len(sets), len(keys) + 1
        self.row = np.concatenate([np.repeat(np.arange(len(side)), side) for side in sizes]).astype(np.int64)
        self.column = np.concatenate([*found, *taken, np.empty(0, np.int64)]).astype(np.int64)
        self.value = np.repeat([1.0, -1.0], [sum(side) for side in sizes])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * rows[self.row], self.shape[1])


def _solve(times, scale: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x with times(x) = target, by conjugate gradients; scale is about the diagonal of times."""
    x, left = np.zeros_like(target), target.copy()
    ahead = direction = left / scale
    size = left @ ahead
    for _ in range(500):
        if size <= 1e-20 * (target @ (target / scale)):
            break
        moved = times(direction)
        step = size / (direction @ moved)
        x, left = x + step * direction, left - step * moved
        ahead = left / scale
        size, before = left @ ahead, size
        direction = ahead + size / before * direction
    return x


def _slices(length: int, size: int = SLICE) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, length, size))


def _words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in _slices(len(texts)):
        hashes, at = hash_words(texts[part], LETTERS)
        yield from (hashes[a:b] for a, b in zip(at[:-1], at[1:]))


def distinct_texts(texts: pa.Array) -> np.ndarray:
    """Positions of texts that share no minimum-hash shingle with an earlier one.

    Copies of one text would make all of its words look telling.
    """
    seen: set[int] = set()
    chosen = []
    for i, shingles in enumerate(s for part in _slices(len(texts)) for s in shingle_sets(texts[part], 4)):
        marks = {int(mix(shingles ^ np.uint64(salt)).min()) for salt in range(1, 6)} if len(shingles) else {0}
        if not marks & seen:
            chosen.append(i)
        seen |= marks
    return np.array(chosen, np.int64)


def fit(texts: pa.Array, toxic: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted feature hashes, their weights and the intercept; share is the share of toxic texts in practice.

    Texts are hashed anew in each pass and matrices are sparse, so beside the texts a fit holds little
    memory, however many features tell texts apart.
    """
    chosen = distinct_texts(texts)
    texts, toxic = texts.take(pa.array(chosen)), toxic[chosen]
    sizes = np.array([toxic.sum(), len(toxic) - toxic.sum()], float)
    prior = np.log(max(share, 1e-4) / max(1 - share, 1e-4))
    if not sizes.all():
        return np.empty(0, np.uint64), np.empty(0), prior

    held = np.zeros((2, BUCKETS), np.float32)
    for own, label in zip(_words_of(texts), toxic):
        held[int(label), np.unique(_features(own) % np.uint64(BUCKETS)).astype(np.int64)] += 1
    telling = np.concatenate([_z(held[1, part], held[0, part], *sizes) > SCREENING_Z for part in _slices(BUCKETS, 1 << 18)])
    del held

    def telling_features(words: np.ndarray) -> np.ndarray:
        features = _features(words)
        return np.unique(features[telling[(features % np.uint64(BUCKETS)).astype(np.int64)]])

    terms, others = _swaps()
    sets, swapped, whose = [], [], []
    for i, own in enumerate(_words_of(texts)):
        sets.append(telling_features(own))
        places, kinds = _find(terms, own)
        if len(places):
            own = own.copy()
            own[places] = others[kinds]
            swapped.append(telling_features(own))
            whose.append(i)
    every, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels = np.repeat(toxic.astype(bool), [len(s) for s in sets])
    z = _z(np.bincount(codes[labels], minlength=len(every)), np.bincount(codes[~labels], minlength=len(every)), *sizes)
    keys = every[z > SCREENING_Z]

    x, change = _Presence(keys, sets), _Presence(keys, swapped, [sets[i] for i in whose])
    ridge = np.append(np.full(len(keys), RIDGE), 1e-6)

    def fixed(weights: np.ndarray) -> np.ndarray:
        return ridge * weights + SWAP_PENALTY * change.transposed_times(change.times(weights))

    weights = np.zeros(len(keys) + 1)
    for _ in range(50):  # Newton steps; the loss is convex
        score = 1 / (1 + np.exp(-np.clip(x.times(weights), -30, 30)))
        gradient = fixed(weights) + x.transposed_times(score - toxic)
        spread = score * (1 - score)
        scale = ridge + np.bincount(x.column, spread[x.row], x.shape[1]) + SWAP_PENALTY * np.bincount(change.column, minlength=x.shape[1])
        step = _solve(lambda w: fixed(w) + x.transposed_times(spread * x.times(w)), scale, gradient)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return keys, weights[:-1], float(weights[-1] + prior - np.log(sizes[0] / sizes[1]))


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability, for each text, that it is toxic."""
        words, at = hash_words(texts, LETTERS)
        owner = np.repeat(np.arange(len(texts)), np.diff(at))
        pairs = mix(words[:-1] + np.uint64(3) * words[1:])
        pairs_in_text = np.flatnonzero(owner[:-1] == owner[1:])
        hits = []
        for values, owners in ((words, owner), (pairs[pairs_in_text], owner[pairs_in_text])):
            found, feature = _find(self.features, values)
            hits.append(owners[found] * max(1, len(self.features)) + feature)
        text, feature = np.divmod(np.unique(np.concatenate(hits)), max(1, len(self.features)))
        total = np.bincount(text, self.weights[feature], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit on at most SAMPLE_PER_LABEL labelled texts of each kind, picked by a hash of the id.

    labels has the id column and toxic (0 or 1, nulls are ignored); usable, an expression over the id
    column, says which rows may be learnt from. Without texts of both kinds every text gets the
    share of toxic labels as its score.
    """
    known = labels.where("toxic IS NOT NULL").select(F.col(id_column), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(usable) if usable is not None else known
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_PER_LABEL) for label in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * SAMPLE_PER_LABEL rows
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text")).join(sample, id_column).select(id_column, "text", "toxic")

    def train_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("text", pa.string()), ("toxic", pa.int32())]))
        keys, weights, intercept = fit(table["text"].combine_chunks(), table["toxic"].to_numpy(), share)
        yield pa.record_batch({"feature": pa.array([*keys.view(np.int64), 0], pa.int64()), "weight": pa.array([*weights, intercept], pa.float64())})

    ordered = rows.select(F.col(id_column).cast("long").alias("id"), "text", "toxic").repartition(1).sortWithinPartitions("id", "toxic")
    fitted = ordered.mapInArrow(train_sample, "feature long, weight double").toPandas()
    if fitted.empty:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(max(share, 1e-4) / max(1 - share, 1e-4))))
    return ToxicityModel(fitted["feature"].to_numpy()[:-1].view(np.uint64), fitted["weight"].to_numpy()[:-1], float(fitted["weight"].iloc[-1]))


def with_scores(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """docs with its toxicity score, in place of any column of that name; null texts are scored as empty ones.

    Only the texts pass through Python; the other columns wait in the executor.
    """

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(texts[part]) for part in _slices(len(texts))]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(score_column, F.arrow_udf(score, "double")(text_column))
