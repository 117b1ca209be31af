"""What each filter removes, and what others would have removed anyway, for every order of filters.

Every document has a mask: one bit per filter that it fails. For a mask, the outcome of all steps of all
orders is fixed, and is written into one big integer with a 64-bit field per outcome. Adding up these
integers over a part's documents counts every outcome at once; no field reaches 2^64, so none spills
into the next. Documents with equal masks are counted first, so a part adds one multiple per mask.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged

FIELD_BYTES = 8
FEWEST_WORDS = 100
LOWEST_DISTINCT_PERCENT = 80
HIGHEST_CAPITALS_PERCENT = 10
OUTCOMES = ("kept", "removed", "redundant")


@lru_cache
def packed_outcomes(filters: int) -> list[dict[str, int]]:
    """For each mask over so many filters: per outcome, an integer with a field for every step of every order."""
    packed = []
    for mask in range(1 << filters):
        fields = {outcome: bytearray(FIELD_BYTES * filters * len(_orders(filters))) for outcome in OUTCOMES}
        for number, order in enumerate(_orders(filters)):
            gone = False
            for step, own in enumerate(order):
                fails = bool(mask >> own & 1)
                at = FIELD_BYTES * (number * filters + step)
                fields["kept"][at] = not gone and not fails
                fields["removed"][at] = fails and not gone
                fields["redundant"][at] = fails and gone
                gone |= fails
        packed.append({outcome: int.from_bytes(data, "little") for outcome, data in fields.items()})
    return packed


@lru_cache
def _orders(filters: int) -> list[tuple[int, ...]]:
    return list(permutations(range(filters)))


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes: a row per order, a column per step."""
    size = filters * len(_orders(filters))
    return np.frombuffer(total.to_bytes(FIELD_BYTES * size, "little"), "<i8").reshape(-1, filters)


def filter_interactions(rows: DataFrame, filters: str, losses: Mapping[str, Column]) -> DataFrame:
    """Outcomes of every step of every order of filters, per part.

    rows has a string part and an integer mask, whose bit i is set where the row fails filter i;
    filters gives each of them a letter. losses names conditions over rows: of rows that meet one, the
    removed ones are counted in its column. Returns part, filter_order, step (from 1), kept, removed,
    redundant (failing, removed earlier), unique_fails (failing this filter only), the losses, and
    shapley: what the step's filter removes, summed over all orders. Empty rows give no parts.
    """
    n, names = len(filters), list(losses)
    flags = [F.coalesce(losses[name], F.lit(False)).alias(name) for name in names]
    counts = rows.select("part", "mask", *flags).groupBy("part", "mask", *names).agg(F.count("*").alias("n"))

    def audit(group: pa.Table) -> pa.Table:
        packed, known = packed_outcomes(n), group.to_pylist()

        def added(outcome: str, chosen: list[dict]) -> np.ndarray:
            return unpack(sum(row["n"] * packed[row["mask"]][outcome] for row in chosen), n)

        orders = np.array(_orders(n))
        only = np.array([sum(row["n"] for row in known if row["mask"] == 1 << own) for own in range(n)])
        columns = {outcome: added(outcome, known) for outcome in OUTCOMES} | {"unique_fails": only[orders]}
        columns |= {name: added("removed", [row for row in known if row[name]]) for name in names}
        columns["shapley"] = np.bincount(orders.ravel(), columns["removed"].ravel(), n).astype(np.int64)[orders]
        labels = {
            "part": pa.array([known[0]["part"]] * orders.size, pa.string()),
            "filter_order": pa.array(np.repeat(["".join(filters[i] for i in order) for order in orders], n), pa.string()),
            "step": pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
        }
        return pa.table(labels | {name: pa.array(values.ravel(), pa.int64()) for name, values in columns.items()})

    longs = [*OUTCOMES, "unique_fails", *names, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` long" for name in longs)
    return counts.groupBy("part").applyInArrow(audit, schema)  # a part has at most 2^(filters + losses) rows


def failed_filters(docs: DataFrame, part: Column) -> DataFrame:
    """doc_id, part and the mask of the filters that a document fails, lowest bit first:

    A under FEWEST_WORDS words; B distinct words under LOWEST_DISTINCT_PERCENT of them; C capitals A-Z
    over HIGHEST_CAPITALS_PERCENT of characters; D any of #$%&*|; E the text of a smaller doc_id.

    Null texts count as empty, a null part as an empty string. A null doc_id is larger than all others;
    rows that repeat an id and its text don't fail E for each other.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "part", words.alias("words"), F.length("text").alias("length"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.rlike("text", F.lit("[#$%&*|]")).alias("marked"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    failed = [
        F.size("words") < FEWEST_WORDS,
        100 * F.size(F.array_distinct("words")) < LOWEST_DISTINCT_PERCENT * F.size("words"),
        100 * F.col("capitals").cast("long") > HIGHEST_CAPITALS_PERCENT * F.col("length").cast("long"),
        F.col("marked"),
    ]
    mask = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(failed)), F.lit(0))
    rank = F.coalesce("doc_id", F.lit(2**63 - 1))
    masks = staged(measured.select("doc_id", rank.alias("rank"), "part", "digest", mask.alias("own")), "filter-masks")
    # joined by text and id, so that the rows of a very common text are spread
    firsts = masks.groupBy("digest").agg(F.min("rank").alias("rank")).withColumn("first", F.lit(0))
    repeated = F.coalesce("first", F.lit(1 << len(failed)))
    return masks.join(firsts, ["digest", "rank"], "left").select("doc_id", "part", (F.col("own") + repeated).alias("mask"))
