"""Appending rows to lasting tables.

`append_table` adds rows to one table and counts them through an Observation attached to the
write, so counting costs no second pass over the data. `append_once` adds rows to several tables as
one named append: its rows lie in a new folder and count only once a commit record names that
folder. Appending under a committed name again does nothing; after a failure it starts over in another
folder, and what the failed attempt left is never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trilha.session import run_id

APPENDS = "_appends"


def append_table(df: DataFrame, target: str, by_name_columns: list[str] | None = None) -> int:
    """Append df to a Parquet folder (a path) or a catalog table (a name without '/').

    A target that does not exist yet is created by the first write. by_name_columns, when given,
    orders the columns as the target expects them; rows are always matched by column name.
    Returns the number of rows appended (0 for an empty batch).
    """
    if by_name_columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in by_name_columns])
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if "/" in target:
        observed.write.mode("append").parquet(target)
    else:
        observed.write.mode("append").saveAsTable(target)
    return int(observation.get.get("rows", 0))


def _table(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/appended/{table}"


def committed_appends(spark: SparkSession, root: str) -> DataFrame:
    """One row per complete append: its name, its folder and the rows it added to each table."""
    schema = "name string, folder string, rows map<string,long>"
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(f"{root.rstrip('/')}/{APPENDS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def append_once(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], name: str) -> str:
    """Append rows to all tables under root, or to none; the folder that holds this append's rows.

    name identifies the append, whoever runs it: one that is already complete is left as it is.
    """
    done = committed_appends(spark, root).filter(F.col("name") == name).first()
    if done is not None:
        return done["folder"]
    folder = run_id()
    rows = {table: append_table(df, f"{_table(root, table)}/append={folder}") for table, df in tables.items()}
    record = spark.createDataFrame([(name, folder, rows)], "name string, folder string, rows map<string,long>")
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{APPENDS}/{folder}")
    return folder


def appended_rows(spark: SparkSession, root: str, table: str, folder: str | None = None) -> DataFrame:
    """All rows that complete appends added to a table, or those of one append."""
    if folder is not None:
        return spark.read.parquet(f"{_table(root, table)}/append={folder}")
    complete = committed_appends(spark, root).select(F.col("folder").alias("append"))
    return spark.read.parquet(_table(root, table)).join(complete, "append", "left_semi").drop("append")


def appended(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """As appended_rows, or an empty table of this schema before the first append."""
    if committed_appends(spark, root).isEmpty():
        return spark.createDataFrame([], schema)
    return appended_rows(spark, root, table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append df to a relational table over JDBC, in batches of batch_size rows per
    statement. Each partition commits on its own; use a staging table and a swap in the
    database when all-or-nothing is needed."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
