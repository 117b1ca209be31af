"""Ingesting archives as they arrive, with Structured Streaming.

The landing folder is a file stream of archives (the binaryFile source, or Parquet files
of archive rows). Each micro-batch is handled by foreachBatch: its archives are validated exactly
as in a snapshot load, and the records of the valid ones are appended to the raw tables under a name
made of the batch's number. An append counts only once it is complete, and a complete one is never
repeated, so a batch replayed after a failure is applied exactly once. The stream's own checkpoint
lets a restart resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans.ingest import raw_rows_of, rows_per_table
from trilha.plans.load import VERDICTS, stage_deliveries
from trilha.session import fresh_dir
from trilha.sinks.tables import append_once, appended_rows
from trilha.specs import RAW_TABLES

ARCHIVE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# The archive table of a table folder: one file, or a folder of part files.
# As a pattern, since Spark takes a plain stream path for a folder.
ARCHIVE_TABLE = "{delivery_archives.parquet}"


def archive_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A stream of arriving archives from a landing folder of Parquet or binary files.

    glob restricts the files read (for example '*.zip' for binaryFile).
    """
    reader = spark.readStream.format(fmt)
    if fmt != "binaryFile":
        reader = reader.schema(ARCHIVE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select("path", "modificationTime", "length", "content")


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], root: str, stop_after_batches: int | None = None) -> None:
    """Hand every micro-batch to handle until the source is drained (or after some batches).

    Progress is kept under root, where a later call resumes. Rows that a stateful query has changed
    arrive in each batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode("update")
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
                query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_batch(spark: SparkSession, archives: DataFrame, root: str, batch_id: int) -> None:
    """Validate one batch of archives and append the records of the valid ones to the raw tables."""
    verdicts, records = stage_deliveries(archives)
    tables = {t.name: raw_rows_of(records, t.file_name) for t in RAW_TABLES}
    append_once(spark, root, tables | {VERDICTS: verdicts}, f"batch {batch_id}")


def run_stream_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    glob: str | None = None,
) -> None:
    """Append the raw rows of arriving archives to the tables under root; resumes where it stopped."""
    stream = archive_stream(spark, source, fmt, max_files_per_trigger, glob)
    drain(stream, lambda archives, batch_id: append_batch(spark, archives, root, batch_id), root, stop_after_batches)


def stream_rows_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per raw table over all complete batches (0 for an empty table)."""
    counts = [
        appended_rows(spark, root, t.name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t.name).alias("raw_table"), "rows")
        for t in RAW_TABLES
    ]
    return rows_per_table(reduce(DataFrame.unionByName, counts))


def stream_ingest_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's archives into raw tables; final rows per raw table.

    A call with the root of an earlier one takes in only new archives. Without root, progress and
    tables live in a fresh folder under the shared checkpoint folder.
    """
    root = root or fresh_dir(spark, "stream_ingest")
    run_stream_ingest(spark, f"{folder}/{ARCHIVE_TABLE}", root, glob="*.parquet")
    return stream_rows_per_table(spark, root)
