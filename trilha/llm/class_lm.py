"""A class-based n-gram language model, trained by exchange clustering.

Words belong to classes; a word's probability is that of its class after the class before it,
times the word's own probability within its class. Frequent words get classes by exchange clustering: a word
moves to the class where the class bigrams of the corpus become likeliest. Then every other word seen
CLASSED_FROM times or more joins the class that suits its neighbours best. The rest
have fixed classes by length, so that also words never seen in training have one.

Word counts cover the whole corpus and are never sent around whole. Only words seen CLASSED_FROM times
or more are broadcast, and of those no more than a fixed number, the most frequent ones;
counts and classes of the others are joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged
from trilha.llm.words import hash_words, small_batches

CLASSES = 64
LENGTHS = 16  # classes of unclustered words, by length in bytes
END = 0  # stands for the end of a text, in place of a word's hash; its class is CLASSES (length 0)
CLUSTERED_SHARE = 2.0**-16  # so at most 65,536 words are clustered
BROADCAST_SHARE = 2.0**-21  # so at most 2,097,152 words have their counts and classes broadcast (50 MB)
CLASSED_FROM = 20  # occurrences from which an unclustered word gets a class by its neighbours
SMALL_GAIN = 1e-3  # clustering ends when the log likelihood rises by less than this share of itself
FEWEST_MOVING = 1 / 16  # of the clustered words at a time
WORD_GROUPS = 64
WORD_BITS = 1 << 25  # of the bitmap that keeps rare words out of a shuffle


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and where each text begins."""
    words, at = hash_words(texts)
    return np.insert(words, at[1:], np.uint64(END)).view(np.int64), at + np.arange(len(at))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 4000):
        words, counts = np.unique(_with_ends(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": pa.array(words), "n": pa.array(counts)})


def _lookup(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's position in the sorted keys, or -1."""
    if len(keys) == 0:
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _lookup_distinct(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """As _lookup, but searching each distinct value once and in order, which is faster among many keys."""
    distinct, at = np.unique(values, return_inverse=True)
    return _lookup(keys, distinct)[at]


def _units(words: np.ndarray, clustered: np.ndarray) -> np.ndarray:
    """Clustered words by position, the others behind them by length."""
    at = _lookup(clustered, words)
    return np.where(at >= 0, at, len(clustered) + (words & 15))


def _count_pairs(clustered: np.ndarray):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = len(clustered) + LENGTHS
        for batch in small_batches(batches, 4000):
            units = _units(_with_ends(batch["text"])[0], clustered)
            before = np.concatenate(([len(clustered)], units[:-1]))  # a text begins behind an end
            pairs, counts = np.unique(before * span + units, return_counts=True)
            yield pa.record_batch({"a": pa.array(pairs // span), "b": pa.array(pairs % span), "n": pa.array(counts)})

    return count


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word makes the corpus likeliest, all other words staying where they are.

    after and before: how often each class follows and precedes each word; own: the words' classes;
    table: counts of class pairs. Only the first CLASSES classes can be chosen.
    """
    best = np.empty(len(own), np.int64)
    for i, (f, p, c) in enumerate(zip(after, before, own)):
        rest = table.copy()
        rest[c] -= f
        rest[:, c] -= p
        rest = np.maximum(rest, 0)
        gain = (_xlogx(rest[:CLASSES] + f) - _xlogx(rest[:CLASSES])).sum(axis=1)
        gain += (_xlogx(rest[:, :CLASSES] + p[:, None]) - _xlogx(rest[:, :CLASSES])).sum(axis=0)
        for total, n in ((rest[:CLASSES].sum(axis=1), f.sum()), (rest[:, :CLASSES].sum(axis=0), p.sum())):
            gain -= _xlogx(total + n) - _xlogx(total)
        best[i] = gain.argmax()
    return best


def _table_of(cells: DataFrame) -> np.ndarray:
    """The sums of (cell, n) as a square table of class pairs."""
    sums = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((CLASSES + LENGTHS) ** 2)
    table[sums["cell"].to_numpy(np.int64)] = sums["n"]
    return table.reshape(CLASSES + LENGTHS, -1)


def _class_table(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = CLASSES + LENGTHS
        table = np.zeros(span * span, np.int64)
        for batch in batches:
            a, b, n = (batch[c].to_numpy() for c in "abn")
            table += np.bincount(classes[a] * span + classes[b], n, minlength=span * span).astype(np.int64)
        cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": pa.array(cells), "n": pa.array(table[cells])})

    return _table_of(pairs.mapInArrow(count, "cell long, n long"))


def log_likelihood(table: np.ndarray) -> float:
    """Of the corpus under its own class pairs, apart from what no change of classes alters."""
    return float(_xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum() - _xlogx(table.sum(axis=1)).sum())


def _neighbours(pairs: DataFrame, words: int) -> DataFrame:
    """Each word's neighbours as (unit, other, n), a word's rows together; a preceding one has words + LENGTHS added to it.

    With a word's rows in one place, a round of clustering shuffles counts by class, not by neighbour.
    """
    follows = F.struct(F.col("a").alias("unit"), F.col("b").alias("other"), "n")
    precedes = F.struct(F.col("b").alias("unit"), (F.col("a") + words + LENGTHS).alias("other"), "n")
    return staged(pairs.select(F.explode(F.array(follows, precedes)).alias("side")).select("side.*").where(F.col("unit") < words).repartition("unit"), "neighbours-of-words")


def cluster_words(pairs: DataFrame, words: int, rounds: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering of units 0 to words - 1; pairs (a, b, n) says how often b follows a.

    Returns the class of every unit and the counts of class pairs. In each round a part of the words may
    move, so that words which attract each other do not swap places for ever; it starts with half of them.
    A round that doesn't raise the likelihood is taken back, and smaller parts move from then on.
    Rounds end when the likelihood hardly rises, or after the given number.
    """
    span, units = CLASSES + LENGTHS, words + LENGTHS
    classes = np.concatenate((np.arange(words) % CLASSES, CLASSES + np.arange(LENGTHS)))
    table = _class_table(pairs, classes)
    near = _neighbours(pairs, words) if words and rounds != 0 else None
    turn, parts, quiet = 0, 2, 0  # quiet: rounds in a row without a notable gain
    while words and turn != rounds and quiet < parts <= 1 / FEWEST_MOVING:
        slots = np.concatenate((classes, span + classes))

        def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(units * 2 * span, np.int64)  # at most 84 MB
            for batch in batches:
                unit, other, n = (batch[c].to_numpy() for c in ("unit", "other", "n"))
                np.add.at(total, unit * 2 * span + slots[other], n)
            cells = np.flatnonzero(total)
            yield pa.record_batch({"unit": pa.array(cells // (2 * span)), "slot": pa.array(cells % (2 * span)), "n": pa.array(total[cells])})

        def choose(group: pa.Table) -> pa.Table:
            members, row = np.unique(group["unit"].to_numpy(), return_inverse=True)
            counts = np.zeros((len(members), 2 * span))
            np.add.at(counts, (row, group["slot"].to_numpy()), group["n"].to_numpy())
            return pa.table({"unit": members, "class": best_classes(counts[:, :span], counts[:, span:], classes[members], table)})

        moving = F.pmod(F.xxhash64("unit"), F.lit(parts)) == turn % parts
        profiles = near.where(moving).mapInArrow(profile, "unit long, slot long, n long")
        chosen = profiles.groupBy(F.pmod("unit", F.lit(WORD_GROUPS))).applyInArrow(choose, "unit long, class long").toPandas()
        moved = classes.copy()
        moved[chosen["unit"].to_numpy(np.int64)] = chosen["class"]
        moved_table = _class_table(pairs, moved)
        gain = log_likelihood(moved_table) - log_likelihood(table)
        quiet = quiet + 1 if gain < SMALL_GAIN * abs(log_likelihood(table)) else 0
        if gain > 0:
            classes, table = moved, moved_table
        else:
            parts *= 2
        turn += 1
    return classes, table


def _known_from(counts: DataFrame) -> int:
    """The fewest occurrences, CLASSED_FROM at least, that no more than 1 / BROADCAST_SHARE words reach."""
    often = counts.where((F.col("n") >= CLASSED_FROM) & (F.col("word") != END))
    sizes = often.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)  # few rows: different counts add up to the corpus at most
    too_many = sizes["n"][sizes["words"].cumsum() > 1 / BROADCAST_SHARE]
    return int(too_many.max()) + 1 if len(too_many) else CLASSED_FROM


def _often_seen(counts: DataFrame) -> np.ndarray:
    """A bitmap of WORD_BITS bits, by hash, of the words seen CLASSED_FROM times or more; a few others have their bit set too."""
    bit = F.expr(f"(word >> 16 & {WORD_BITS - 1}) + 1")
    pages = counts.where(F.col("n") >= CLASSED_FROM).groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((WORD_BITS >> 15, 4096), np.uint8)
    for page, bits in pages.toLocalIterator():
        bitmap[page - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _count_neighbours(clustered: np.ndarray, classes: np.ndarray, often: np.ndarray):
    """How often each class follows (slot) and precedes (slot + number of classes) each unclustered word in the bitmap."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = CLASSES + LENGTHS
        for batch in small_batches(batches, 4000):
            words = _with_ends(batch["text"])[0]
            own = classes[_units(words, clustered)]
            bit = words >> 16 & (WORD_BITS - 1)
            at = np.flatnonzero((own > CLASSES) & (often[bit >> 3] >> (bit & 7) & 1 == 1))  # never the last, which is an end
            distinct, row = np.unique(words[at], return_inverse=True)
            before = np.concatenate(([CLASSES], own[:-1]))[at]
            cells, counts = np.unique(np.concatenate((row * 2 * span + own[at + 1], (row * 2 + 1) * span + before)), return_counts=True)
            yield pa.record_batch({"word": pa.array(distinct[cells // (2 * span)]), "slot": pa.array(cells % (2 * span)), "n": pa.array(counts)})

    return count


def joined_classes(word: np.ndarray, slot: np.ndarray, n: np.ndarray, table: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The class, of those allowed, that makes the corpus likeliest when a word joins it; for each word by itself.

    word (0, 1, ... in order), slot and n list how often each class follows and precedes each word.
    """
    span = len(table)
    sides = np.concatenate((table[allowed], table[:, allowed].T), axis=1).T  # by slot and class
    gains = _xlogx(sides[slot] + n[:, None]) - _xlogx(sides)[slot]
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    gain = np.add.reduceat(gains, begins)
    for side, totals in ((slot < span, sides[:span].sum(axis=0)), (slot >= span, sides[span:].sum(axis=0))):
        seen = np.add.reduceat(np.where(side, n, 0), begins)
        gain -= _xlogx(totals + seen[:, None]) - _xlogx(totals)
    return allowed[gain.argmax(axis=1)]


def class_other_words(texts: DataFrame, clustered: np.ndarray, classes: np.ndarray, table: np.ndarray, often: np.ndarray) -> DataFrame:
    """The best class of each unclustered word seen CLASSED_FROM times or more, as (word, class)."""
    used = np.unique(classes[: len(clustered)])  # an empty class suits any single word, so unlike words would meet there
    if len(used) == 0:
        return texts.sparkSession.createDataFrame([], "word long, class long")

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            near = batch["near"]
            word, slot, n = pc.list_parent_indices(near), near.flatten().field("slot"), near.flatten().field("n")
            best = joined_classes(word.to_numpy(), slot.to_numpy(), n.to_numpy(), table, used) if batch.num_rows else used[:0]
            yield pa.record_batch({"word": batch["word"], "class": pa.array(best)})

    # Counts are summed within each batch already, so they are shuffled once, by word, for both groupings.
    near = texts.mapInArrow(_count_neighbours(clustered, classes, often), "word long, slot long, n long").repartition("word")
    profiles = near.groupBy("word", "slot").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.collect_list(F.struct("slot", "n")).alias("near"),  # at most 2 * (CLASSES + LENGTHS) entries
        F.sum(F.when(F.col("slot") < CLASSES + LENGTHS, F.col("n"))).alias("seen"),
    )
    return staged(profiles.where(F.col("seen") >= CLASSED_FROM).select("word", "near").mapInArrow(choose, "word long, class long"), "word-classes")


def _count_class_pairs(texts: DataFrame, known: np.ndarray, known_classes: np.ndarray, chosen: DataFrame, others: np.ndarray) -> np.ndarray:
    """How often each class follows each other one in all texts.

    Pairs of known words are counted where they are read. Of the others, only words in the bitmap can have
    a class by their neighbours; it's looked up in chosen. Without such words, no word is looked up.
    """
    span = CLASSES + LENGTHS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4000):
            words = _with_ends(batch["text"])[0]
            at, bit = _lookup_distinct(known, words), words >> 16 & (WORD_BITS - 1)
            own = CLASSES + (words & 15)
            own[at >= 0] = known_classes[at[at >= 0]]
            own[(at < 0) & (words != END) & (others[bit >> 3] >> (bit & 7) & 1 == 1)] = -1  # to be looked up
            words, own = np.insert(words, 0, END), np.insert(own, 0, CLASSES)  # a text begins behind an end
            open_ = np.minimum(own[:-1], own[1:]) < 0
            cells = np.bincount((own[:-1] * span + own[1:])[~open_], minlength=span * span)
            full, pairs = np.flatnonzero(cells), np.flatnonzero(open_)
            a, b = own[pairs], own[pairs + 1]
            # A side that needs no lookup has the other's word as its key, which spreads such rows.
            columns = (
                (full, np.where(a < 0, words[pairs], words[pairs + 1])), (full // span, a),
                (full, np.where(b < 0, words[pairs + 1], words[pairs])), (full % span, b), (cells[full], np.ones(len(pairs), np.int64)),
            )
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["word_a", "a", "word_b", "b", "n"])

    pairs = texts.mapInArrow(count, "word_a long, a long, word_b long, b long, n long")
    for side in "ab":
        word = f"word_{side}"
        looked_up = F.coalesce("class", F.expr(f"{CLASSES} + ({word} & 15)"))
        pairs = pairs.join(chosen.withColumnRenamed("word", word), word, "left").withColumn(side, F.when(F.col(side) < 0, looked_up).otherwise(F.col(side))).drop("class", word)
    return _table_of(pairs.select((F.col("a") * span + F.col("b")).alias("cell"), "n"))


@dataclass
class ClassModel:
    """counts is the table (word, n, class) of all training words; the arrays have bounded sizes."""

    counts: DataFrame
    tokens: int
    types: int
    known_from: int  # occurrences from which a word is known
    known: np.ndarray  # frequent words, sorted
    known_counts: np.ndarray
    known_classes: np.ndarray
    transitions: np.ndarray  # log10 probability of a class after a class
    class_tokens: np.ndarray
    class_types: np.ndarray
    discount: float  # taken from the count of each word classed by length, for unknown ones


def train(docs: DataFrame, text_column: str = "text") -> ClassModel:
    """Learn from all texts; null counts as empty. Without texts, all words are unknown."""
    texts = docs.select(F.col(text_column).alias("text"))
    counts = staged(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, types, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    known_from = _known_from(counts)
    known = counts.where((F.col("n") >= known_from) & (F.col("word") != END)).orderBy("word").toPandas()
    words, known_counts = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    clustered = words[known_counts > max(tokens * CLUSTERED_SHARE, 20)]
    pairs = staged(texts.mapInArrow(_count_pairs(clustered), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "pairs")
    classes, table = cluster_words(pairs, len(clustered))

    often = _often_seen(counts)
    chosen = class_other_words(texts, clustered, classes, table, often)
    by_length = F.expr(f"{CLASSES} + (word & 15)")
    counts = staged(counts.join(chosen, "word", "left").select("word", "n", F.coalesce("class", by_length).alias("class")), "classed-words")

    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    at = sums["class"].to_numpy(np.int64)
    class_tokens, class_types = np.zeros(CLASSES + LENGTHS), np.zeros(CLASSES + LENGTHS)
    class_tokens[at], class_types[at] = sums["n"], sums["types"]
    known = counts.where((F.col("n") >= known_from) & (F.col("word") != END)).orderBy("word").select("class").toPandas()
    known_classes, own = known["class"].to_numpy(np.int64).copy(), classes[: len(clustered)]
    places = _lookup(words, clustered)
    for moved, sign in ((known_classes[places], -1), (own, 1)):  # the table of counts has clustered words by length
        np.add.at(class_tokens, moved, sign * known_counts[places])
        np.add.at(class_types, moved, sign)
    known_classes[places] = own

    table = _count_class_pairs(texts, words, known_classes, chosen, _often_seen(counts.where(F.col("n") < known_from)))
    share = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * len(table))
    transitions = np.log10((table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5))
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    return ClassModel(counts, int(tokens), int(types), known_from, words, known_counts, known_classes, transitions, class_tokens, class_types, discount)


def score(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score.

    score is the text's log10 probability under the class model, its end counted as a token;
    base_score that under single words with one added to each count. Unknown words count as one
    word of their length. Null texts are empty.
    """
    light = {k: v for k, v in vars(model).items() if k != "counts"}
    shared = docs.sparkSession.sparkContext.broadcast(light)  # bounded by BROADCAST_SHARE

    lists_of = ("word", "before", "after", "following")  # of each word to be looked up; following is END unless it is one too

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        totals = np.log10(np.maximum(m["class_tokens"], 1))
        for batch in small_batches(batches):
            words, at = _with_ends(batch["text"])
            found, ends = _lookup_distinct(m["known"], words), words == END
            counted = found >= 0
            counts, classes = np.zeros(len(words)), np.where(ends, CLASSES, -1)  # -1: to be looked up
            counts[counted], classes[counted] = m["known_counts"][found[counted]], m["known_classes"][found[counted]]
            before = np.concatenate(([CLASSES], classes[:-1]))
            taken = np.where(classes < CLASSES, 0, m["discount"])
            value = np.where((before >= 0) & (classes >= 0), m["transitions"][before, classes], 0)
            value += np.where(counted, np.log10(np.maximum(counts - taken, 1e-9)) - totals[classes], 0)
            base = np.where(counted, np.log10(counts + 1.0), 0)
            rare = np.flatnonzero(classes < 0)  # never the last, which is an end
            offsets = pa.array(np.searchsorted(rare, at).astype(np.int32))
            following = np.where(classes[rare + 1] < 0, words[rare + 1], END)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (words[rare], before[rare], classes[rare + 1], following)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(np.diff(at)), pa.array(np.add.reduceat(counted.astype(np.int64), at[:-1])),
                 pa.array(np.add.reduceat(base, at[:-1])), pa.array(np.add.reduceat(value, at[:-1])), *lists],
                ["row", "id", "n_tokens", "n_known", "base", "value", *lists_of],
            )

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    partials = staged(texts.mapInArrow(
        partial, f"row long, id {kind}, n_tokens long, n_known long, base double, value double, " + ", ".join(f"{c} array<long>" for c in lists_of)
    ), "partial-scores")
    rare = partials.select("row", F.explode(F.arrays_zip(*lists_of)).alias("w")).select("row", "w.*")
    rarely = model.counts.where(F.col("n") < model.known_from)
    n, own, span = F.col("n"), F.col("class"), CLASSES + LENGTHS
    transitions = F.lit(model.transitions.ravel())

    def step(a: Column, b: Column) -> Column:
        return F.when((a >= 0) & (b >= 0), F.get(transitions, (a * span + b).cast("int"))).otherwise(0.0)

    def by_class(values: np.ndarray) -> Column:
        return F.get(F.lit(np.log10(np.maximum(values, 1))), own.cast("int"))

    within = F.when(n.isNull(), float(np.log10(model.discount)) + by_class(model.class_types)).when(own < CLASSES, F.log10(n)).otherwise(F.log10(n - model.discount))
    looked_up = staged(
        rare.join(rarely, "word", "left").withColumn("class", F.coalesce("class", F.expr(f"{CLASSES} + (word & 15)"))).select(
            "row", "class", "following", n.isNotNull().cast("long").alias("more_known"), F.log10(F.coalesce(n, F.lit(0)) + 1).alias("more_base"),
            (within - by_class(model.class_tokens) + step(F.col("before"), own) + step(own, F.col("after"))).alias("more_value"),
        ), "looked-up-words",
    )
    next_words = rarely.select(F.col("word").alias("following"), F.col("class").alias("next"))
    next_class = F.coalesce("next", F.expr(f"{CLASSES} + (following & 15)"))
    between = looked_up.where(F.col("following") != END).join(next_words, "following", "left").select(
        "row", F.lit(0).cast("long").alias("more_known"), F.lit(0.0).alias("more_base"), step(own, next_class).alias("more_value")
    )
    more = ("more_known", "more_base", "more_value")
    sums = looked_up.select("row", *more).unionByName(between).groupBy("row").agg(*(F.sum(c).alias(c) for c in more))
    end_count = model.counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    zero = F.lit(0)
    return partials.drop(*lists_of).join(sums, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero) + int(end_count > 0)).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + float(np.log10(end_count + 1))
         - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (F.col("value") + F.coalesce("more_value", F.lit(0.0))).alias("score"),
    )
