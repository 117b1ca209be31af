"""Shards of near-equal bytes by sampled splitters, in DataFrame operations only.

Keys are sampled with a probability proportional to their row's size; the sample's quantiles
cut the key space into ranges of similar weight. A key that fills ranges alone, shared by very many
rows, gets a range of its own, subdivided by id; other ranges that hold too much are subdivided by
key, so rows with equal keys stay next to each other. Running sizes within each part, on top
of the sizes of all parts before it, give every row its place in one long line of bytes, which is
cut into shards of equal length. Only ids, keys and sizes are moved, never texts.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.staging import staged

RANGES = 256
SAMPLES_PER_RANGE = 16
_UNIT = 2**32


def place_by_bytes(docs: DataFrame, shards: int, key: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    size is the text's UTF-8 bytes plus one, so empty texts count; null counts as empty. Rows with
    equal keys (a long) lie next to each other and share a shard unless a cut falls among them.
    Shards differ by at most about the size of one document.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = staged(
        docs.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.coalesce(key, F.lit(0)).cast("long").alias("key"),
        ),
        "sizes",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]

    draw = F.pmod(F.xxhash64("id", "key", "size"), F.lit(_UNIT)) / _UNIT
    sample = rows.where(draw < F.col("size") * (RANGES * SAMPLES_PER_RANGE / total)).agg(F.array_sort(F.collect_list("key"))).first()[0]
    heavy = [k for k, drawn in Counter(sample).items() if drawn >= SAMPLES_PER_RANGE]  # at most about RANGES keys
    quantiles = {sample[len(sample) * i // RANGES] for i in range(1, RANGES)} if sample else set()
    splitters = sorted(quantiles | set(heavy) | {k + 1 for k in heavy if k < 2**63 - 1})
    bounds = F.array(*map(F.lit, splitters)) if splitters else F.expr("CAST(array() AS array<bigint>)")
    ranged = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))

    weights = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    overfull = weights.select("range", F.greatest(F.lit(1), F.ceil(F.col("bytes") * RANGES / total / 2)).cast("int").alias("pieces"))
    spread = F.when(F.col("key").isin(heavy), F.xxhash64("id")).otherwise(F.xxhash64("key"))
    part = F.pmod(spread, F.col("pieces")).cast("int")
    parts = staged(ranged.join(F.broadcast(overfull), "range").withColumn("part", part).drop("pieces"), "parts")  # a row per range

    line = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part, a few hundred
    sums = parts.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = sums.select(
        "range", "part", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes"), F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("rows")
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    run = parts.select("*", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("ahead"), F.count("*").over(inside).alias("nth"))
    middle = F.col("bytes") + F.col("ahead") + F.col("size") / 2
    placed = staged(
        run.join(F.broadcast(before), ["range", "part"]).select(
            "id", "size", "text_crc32", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
            (F.col("rows") + F.col("nth")).alias("nth"),
        ),
        "places",
    )
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot")
    )
