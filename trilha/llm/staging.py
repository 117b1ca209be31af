"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trilha.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and a join on the
    result shuffles it anew, so adaptive execution can split a hot key.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
