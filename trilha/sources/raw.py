"""Reading the raw text tables.

A raw table is stored as `<folder>/<table>.parquet` with plain column names, every column
a string. Reads select only the columns a job needs, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilha.operators.identity import with_position


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def read_raw(spark: SparkSession, folder: str, table: str, positioned: bool = False) -> DataFrame:
    """A raw table; with positioned=True each row also carries its file and row index."""
    df = read_table(spark, folder, table)
    return with_position(df) if positioned else df
