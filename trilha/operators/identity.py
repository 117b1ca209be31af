"""Identity columns: a distinct positive 64-bit number per row, stable across reruns.

A raw row's identity is its position in the raw input: the number of rows in the files
sorted before its file, plus its index inside the file, plus one. That equals a global
row number in storage order (the insert order of the raw table), yet needs no sort of
the data and no single-partition window over rows:

* per-file row counts come from an aggregate over scan metadata only;
* the running offsets are a window over one row per file, so that step grows with the
  number of files, never with the number of rows;
* the offsets, one row per file, are broadcast to the rows, which stay where they are: a join by
  file would move every row, and send each file's rows to one task.

Rows keep their number through any filter or join, so rejected rows leave gaps, as
identity columns allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"


def with_position(df: DataFrame) -> DataFrame:
    """Add the source file and row index of each row of a file-based DataFrame."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def file_offsets(positioned: DataFrame) -> DataFrame:
    """Per source file, the number of rows in all files sorted before it."""
    counts = positioned.groupBy(SOURCE_FILE).agg((F.max(SOURCE_ROW) + F.lit(1)).alias("_rows"))
    before = Window.orderBy(SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(SOURCE_FILE, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def assign_identity(rows: DataFrame, name: str, positioned_input: DataFrame) -> DataFrame:
    """Add column name = input position + 1 to rows that carry their source position.

    positioned_input is the whole input the rows came from (with_position applied), so
    the numbering does not depend on which rows were kept.
    """
    offsets = file_offsets(positioned_input)
    joined = rows.join(F.broadcast(offsets), on=SOURCE_FILE, how="left")
    return joined.withColumn(
        name, (F.col("_offset") + F.col(SOURCE_ROW) + F.lit(1)).cast("bigint")
    ).drop("_offset")


def has_position(df: DataFrame) -> bool:
    return SOURCE_FILE in df.columns and SOURCE_ROW in df.columns
