"""Packing of tokenized documents into sequences of a fixed length by minimum bin slack.

Sequences are filled one after the other: the longest piece left opens a sequence, and a
subset-sum search over all lengths still available, held as a bitset, finds the combination
that fills the rest best. Which piece of a given length is taken does not matter, so the search
only needs the number of pieces of each length: at most `capacity` numbers for any amount of
text. A combination is used for as many sequences as the counts allow. The plan is then applied to
the pieces themselves by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.staging import staged

END_ID = 1
SALTS = 256


def fullest_combination(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to room, longer lengths first."""
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= (reached << length * times) & mask
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, uses, first sequence, offset), ordered by length and rank.

    Pieces of `length` whose rank starts at `first rank` go to `uses` places in each sequence
    from `first sequence` on, the first of them at `offset`.
    """
    counts, used = dict(counts), Counter()
    sequence, rows = 0, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest_combination({n: c for n, c in counts.items() if c}, capacity - longest) if longest < capacity else Counter()
        counts[longest] += 1
        chosen[longest] += 1
        repeats, offset = min(counts[n] // uses for n, uses in chosen.items()), 0
        for length, uses in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], uses, sequence, offset))
            used[length] += uses * repeats
            offset += uses * length
            counts[length] -= uses * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _tokenizer(path: str, capacity: int):
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from trilha.llm.token_ids import word_ids

        ids_of = word_ids(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = ids_of.of_text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["id", "piece", "start", "length", "ids_crc32"])

    return tokenize


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids and end id, cut into pieces of at most `capacity`: id, piece, start, length, ids_crc32."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_tokenizer(tokenizer_path, capacity), "id long, piece int, start long, length long, ids_crc32 long")


def _placer(plan, capacity: int):
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, uses, sequences, offsets = plan.value.T
        keys = lengths.astype(np.float64) * 2.0**40 + firsts
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, length * 2.0**40 + rank, side="right") - 1
            turn = rank - firsts[at]
            sequence = sequences[at] + turn // uses[at]
            offset = offsets[at] + turn % uses[at] * length
            yield batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces: (id, piece, length up to capacity, more columns). Adds sequence_id and offset.

    Ranks within a length are counted in salted parts, so a length that a third of all pieces
    share is numbered by many tasks. Equal (id, piece) rows are separate pieces.
    """
    spark = pieces.sparkSession
    salted = staged(pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(SALTS)).cast("int")), "pieces")
    parts = staged(salted.groupBy("length", "salt").agg(F.count("*").alias("n")), "parts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("id", "piece")
    ranked = salted.withColumn("rank", F.row_number().over(within)).join(before, ["length", "salt"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("rank") - 1).alias("rank"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(_placer(plan, capacity), f"{fields}, sequence_id long, offset long")
