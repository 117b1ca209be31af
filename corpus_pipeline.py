"""A training corpus from raw documents: toxic texts out, copies out, near-copies out, then packing.

Each stage takes (spark, docs, folder) and returns a DataFrame; run() writes every stage's result to
the shared checkpoint folder and hands it to the next one. All stages but the last return the
columns they were given. folder holds documents.parquet and labels.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.llm import queries
from trilha.llm.block_naming import exact_duplicates
from trilha.llm.near_dedup import near_duplicates
from trilha.llm.staging import staged
from trilha.llm.toxicity import train, with_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the folder's labels, does not reject."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_scores(docs, model, score_column="toxicity_score_").where(F.col("toxicity_score_") < queries.TOXIC_FROM).drop("toxicity_score_")


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a unique row_key_, as ids may be null or repeated; staged, as a later scan need not number rows alike."""
    return staged(docs.withColumn("row_key_", F.monotonically_increasing_id()), "keyed-rows")


def _first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group (a null id is last); groups has row_key_ and group_."""
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key_")
    firsts = rows.select("row_key_", "doc_id").join(groups, "row_key_").groupBy("group_").agg(F.min(order).alias("first"))
    return rows.join(firsts.select("first.row_key_"), "row_key_", "left_semi").drop("row_key_")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts, the one with the smallest id."""
    rows = _keyed(docs)
    return _first_of_groups(rows, exact_duplicates(rows, "row_key_").select("row_key_", F.col("keep_id").alias("group_")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similarities of at least 0.8, the one with the smallest id.

    With 30 bands, about one pair in 150,000 at 0.8 has no band key in common.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows, "row_key_", percent=80, bands=30)
    return _first_of_groups(rows, groups.select("row_key_", F.col("component_id").alias("group_")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of fixed length."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
