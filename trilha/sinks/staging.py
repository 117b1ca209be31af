"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators.rules import VIOLATIONS, check_primary_key, repeated_keys
from trilha.session import fresh_dir


def staged(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write df once as Parquet under the shared checkpoint folder and read it back.

    Later steps start from these files, read only the columns they need and survive lost
    executors. A filter on partition_by reads only the matching folders.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_staged_primary_key(rows: DataFrame, key: str) -> DataFrame:
    """Check the primary key of rows against a staged list of repeated keys, usually a short one."""
    return check_primary_key(rows, key, staged(repeated_keys(rows, [key]), "repeated-keys"))


def split_by_verdict(rows: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of checked rows, evaluated once; each reads only its own files."""
    both = staged(rows.withColumn("accepted_", F.size(VIOLATIONS) == 0), purpose, partition_by="accepted_")
    return both.filter("accepted_").drop("accepted_"), both.filter("NOT accepted_").drop("accepted_")
