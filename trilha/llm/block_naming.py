"""Exact duplicates by deterministic naming of text blocks.

A text is cut into blocks of a fixed number of characters. All blocks are sorted, and equal
blocks get one integer name. Adjacent names of a text then form pairs, which are sorted and named
in the same way, until every text has a single name. Texts have the same name and
the same number of rounds exactly when they are equal: contents are compared, not only hashes.

Sorting deals rows out by (hash of the block, row), so copies of one block spread over as many
tasks as they need. A block that lies on both sides of a cut between tasks gets a name from each,
which are made one afterwards; at most the first and the last hash of a task can be affected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.staging import staged

BLOCK_CHARACTERS = 16384
NORMAL_SPACE = r"[\x20\x09-\x0D]+"


def _name_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each run of equal blocks of a sorted partition; rows with position -1 list the blocks at its ends."""
    name = TaskContext.get().partitionId() << 40
    first_hash = last_hash = last_block = None
    ends: dict[str, int] = {}
    row_type = pa.int64()

    def end_rows() -> pa.RecordBatch:
        n = len(ends)
        return pa.record_batch({
            "row": pa.nulls(n, row_type), "position": pa.array([-1] * n, pa.int64()),
            "name": pa.array(ends.values(), pa.int64()), "block": pa.array(ends.keys(), pa.string()),
        })

    for batch in batches:
        names, row_type = [], batch["row"].type
        for hashed, block in zip(batch["hash"].to_pylist(), batch["block"].to_pylist()):
            if hashed != last_hash:
                if last_hash is not None and last_hash == first_hash:
                    yield end_rows()
                first_hash = hashed if last_hash is None else first_hash
                last_hash, last_block, ends = hashed, None, {}
            if block != last_block:
                name, last_block = name + 1, block
                ends[block] = name
            names.append(name)
        yield pa.record_batch({
            "row": batch["row"], "position": batch["position"],
            "name": pa.array(names, pa.int64()), "block": pa.nulls(len(names), pa.string()),
        })
    if last_hash is not None:
        yield end_rows()


def name_blocks(rows: DataFrame, purpose: str) -> DataFrame:
    """rows: (row of any type, position, block string). Returns (row, position, name); equal blocks, and only they, share a name."""
    dealt = rows.withColumn("hash", F.xxhash64("block")).repartitionByRange("hash", "row", "position")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, position long, name long, block string"
    named = staged(dealt.sortWithinPartitions("hash", "block").mapInArrow(_name_runs, schema), purpose)
    ends = named.where("position = -1").select("name", "block")
    shared = ends.groupBy("block").agg(F.min("name").alias("lowest"), F.max("name").alias("highest")).where("lowest != highest")
    same = ends.join(shared, "block").where("name != lowest").select("name", "lowest").distinct()
    return named.where("position >= 0").join(same, "name", "left").select("row", "position", F.coalesce("lowest", "name").alias("name"))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256 (of the normalised text).

    Texts are equal when identical after each run of spaces and \\x09-\\x0D becomes one space;
    null counts as empty. Of equal texts the row with the smallest id stays (a null id is last),
    and of rows that repeat an id with equal texts just one.
    """
    normal = F.regexp_replace(F.coalesce(text_column, F.lit("")), NORMAL_SPACE, " ")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), normal.alias("text"))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    )
    # Id and checksum travel with the row number, as a later scan need not number rows alike.
    row = F.struct("row", "id", F.when(F.col("position") == 0, F.sha2("text", 256)).alias("sha256"))
    cut = texts.select("row", "id", "text", F.posexplode(blocks).alias("position", "block"))
    named = name_blocks(cut.select(row.alias("row"), F.col("position").cast("long").alias("position"), "block"), "names")
    rows = staged(named.select("row.*", "position", "name"), "blocks")
    heads = rows.where("position = 0").select("row", "id", "sha256")
    names, finished, rounds = rows.select("row", "position", "name"), None, 0
    while True:
        longer = names.where("position = 1").select("row")
        done = names.join(longer, "row", "left_anti").select("row", F.lit(rounds).alias("rounds"), "name")
        finished = done if finished is None else finished.unionByName(done)
        if longer.isEmpty():
            break
        half = F.floor(F.col("position") / 2).alias("position")
        side = [F.max(F.when(F.col("position") % 2 == i, F.col("name"))) for i in (0, 1)]
        pairs = names.join(longer, "row").groupBy("row", half).agg(F.concat_ws(",", *side).alias("block"))
        names, rounds = staged(name_blocks(pairs, "names"), "pairs"), rounds + 1

    texts = staged(heads.join(finished, "row"), "texts")
    groups = texts.groupBy("rounds", "name").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"), F.count("*").alias("group_size")
    )
    return texts.join(staged(groups, "groups"), ["rounds", "name"]).select(
        F.col("id").alias(id_column), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha256").alias("text_sha256"),
    )
