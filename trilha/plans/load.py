"""Jobs that write: the raw snapshot load and the Silver layer publish.

Both publish through sinks.snapshot, so a reader sees all tables of one run or all of
the previous run, never a mix, and a failed job leaves published data untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.rules import VIOLATIONS
from trilha.plans.ingest import is_valid, judged, latest_trip_rows, raw_rows_of, trip_records, verdicts_of
from trilha.plans.silver import (
    CHILD_SPECS,
    RAW_ID,
    TRIP_COLUMNS,
    number_rows,
    numbered_child_rows,
    typed_trips,
)
from trilha.session import fresh_dir, run_id
from trilha.sinks.snapshot import latest_run, publish, publish_counted, read_published
from trilha.sinks.staging import split_by_verdict, staged, with_staged_primary_key
from trilha.sources.archives import file_records, read_archives
from trilha.operators.identity import SOURCE_FILE, SOURCE_ROW, with_position
from trilha.sources.raw import read_raw
from trilha.specs import RAW_BY_NAME, RAW_TABLES, SILVER_VIAGEM

VERDICTS = "archive_verdicts"


def header_named(rows: DataFrame, table: str) -> DataFrame:
    """Raw rows with the delivered CSV headers as column names (all text)."""
    spec = RAW_BY_NAME[table]
    return rows.select(*[F.col(c).alias(h) for c, h in spec.columns])


def plain_named(rows: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with plain column names, from delivered-header names."""
    spec = RAW_BY_NAME[table]
    return rows.select(*[F.col(f"`{h}`").alias(c) for c, h in spec.columns], *keep)


class RejectedInput(Exception):
    """A strict load found rejected input and published nothing; path is the table of all rejections."""

    def __init__(self, message: str, path: str) -> None:
        super().__init__(message)
        self.path = path


def refuse_rejected(rejected: DataFrame, root: str, what: str) -> None:
    """Raise RejectedInput if there are any rejected rows, after writing all of them to a table
    under the target's _rejected folder, which the error names."""
    if rejected.isEmpty():
        return
    path = f"{root.rstrip('/')}/_rejected/{run_id()}/{what}"
    rejected.write.parquet(path)
    raise RejectedInput(f"rejected {what}, nothing published; every one is listed in {path}", path)


def stage_deliveries(archives: DataFrame, allow_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Verdicts of all archives, and the records of the valid ones with path and modificationTime.

    Both read one staged copy. Archives are opened twice in a single pass: once for all
    checks and, where valid, once for their records.
    """
    checked = judged(archives.select("path", "modificationTime", "content"), allow_empty)
    loaded = checked.withColumn("content", F.when(is_valid(), F.col("content")))
    rows = staged(file_records(loaded, ("path", "modificationTime", "reasons")), "deliveries")
    return verdicts_of(rows.filter("file_name IS NULL")), rows.filter("record_number > 0").drop("reasons")


def load_raw_snapshot(
    spark: SparkSession, archives: DataFrame, root: str, strict: bool = False, allow_empty: bool = False
) -> str:
    """Load every valid archive into the four raw tables as one committed snapshot.

    The archive verdicts, with every reason an archive fails, are published with the
    tables. A later load under the same root replaces all of them. Returns the run name.

    strict makes any rejected archive fail the whole load before anything is written,
    as one database transaction would; otherwise rejected archives are skipped and
    reported. allow_empty accepts header-only files.
    """
    verdicts, records = stage_deliveries(archives, allow_empty)
    if strict:
        refuse_rejected(verdicts.filter(F.col("status") == "rejected"), root, "archives")
    tables = {t.name: header_named(raw_rows_of(records, t.file_name, keep=()), t.name) for t in RAW_TABLES}
    return publish(spark, root, tables | {VERDICTS: verdicts})


def read_raw_snapshot(
    spark: SparkSession, root: str, table: str, run: str | None = None, positioned: bool = False
) -> DataFrame:
    """A raw table of a committed snapshot, with plain column names; positioned adds each
    row's file and row index, for identity numbering."""
    df = read_published(spark, root, table, run)
    if positioned:
        df = with_position(df)
        return plain_named(df, table, keep=(SOURCE_FILE, SOURCE_ROW))
    return plain_named(df, table)


def raw_snapshot_tables(spark: SparkSession, root: str, run: str | None = None) -> dict[str, DataFrame]:
    """The four raw tables of one committed snapshot (resolved once), ready for Silver."""
    run = run or latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed raw snapshot under {root}")
    return {t.name: read_raw_snapshot(spark, root, t.name, run, positioned=True) for t in RAW_TABLES}


def snapshot_counts(spark: SparkSession, root: str, run: str) -> DataFrame:
    parts = [
        read_published(spark, root, t.name, run).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(t.name).alias("raw_table"), F.col("rows_loaded").cast("bigint")
        )
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_raw_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all valid delivered archives as a new raw snapshot; rows loaded per table.

    The snapshot replaces the one under root; without root it goes to a fresh folder under the
    shared checkpoint folder.
    """
    root = root or fresh_dir(spark, "raw_snapshot")
    run = load_raw_snapshot(spark, read_archives(spark, folder), root)
    return snapshot_counts(spark, root, run)


def publish_silver_layer(
    spark: SparkSession, raw: dict[str, DataFrame], root: str, strict: bool = False, also: dict[str, DataFrame] | None = None
) -> tuple[str, dict[str, int]]:
    """Build the four Silver tables and their quarantines from one raw snapshot, publish
    them together, and return the run name and the rows written per table.

    Trips are typed and checked first, children then against the accepted trips. Each raw
    row is typed once, into a staged table split by verdict; a Silver table and its
    quarantine read only their own part. Tables named in also join the same publish.

    strict fails the whole publish, writing nothing, when any row breaks a rule (as an
    insert into constrained tables would); the error names the rules broken.
    """
    typed = with_staged_primary_key(typed_trips(raw["raw_viagem"]), "id_viagem")
    trips, refused = split_by_verdict(typed.select(RAW_ID, *TRIP_COLUMNS, VIOLATIONS), "typed-trips")
    tables = {
        SILVER_VIAGEM.name: trips.select(*TRIP_COLUMNS),
        "quarantine_viagem": refused.select(F.col(RAW_ID).alias("raw_id"), *TRIP_COLUMNS, VIOLATIONS),
    }
    for spec in CHILD_SPECS:
        raw_child = raw[spec.raw]
        rows, refused = split_by_verdict(numbered_child_rows(raw_child, spec, trips), f"typed-{spec.name}")
        tables[spec.name] = number_rows(rows, spec, raw_child).select(spec.identity, *spec.column_names)
        tables["quarantine_" + spec.name.split("_", 1)[1]] = refused.select(F.col(RAW_ID).alias("raw_id"), *spec.column_names, VIOLATIONS)
    if strict:
        broken = [
            df.select(F.lit(name.removeprefix("quarantine_")).alias("silver_table"), F.explode(VIOLATIONS).alias("rule"))
            for name, df in tables.items() if name.startswith("quarantine_")
        ]
        refuse_rejected(reduce(DataFrame.unionByName, broken).groupBy("silver_table", "rule").count(), root, "rules")
    return publish_counted(spark, root, tables | (also or {}))


def silver_counts(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    """Input, accepted and rejected rows per Silver table, from the rows each publish wrote
    (every raw row lands in its table or its quarantine)."""
    rows = []
    for name in ("silver_viagem",) + tuple(s.name for s in CHILD_SPECS):
        ok, bad = written[name], written["quarantine_" + name.split("_", 1)[1]]
        rows.append((name, ok + bad, ok, bad))
    return spark.createDataFrame(rows, "silver_table string, input_rows bigint, accepted bigint, rejected bigint")


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables of a folder, positioned for identity numbering."""
    return {t.name: read_raw(spark, folder, t.name, positioned=True) for t in RAW_TABLES}


def build_and_publish_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the Silver layer of a folder of raw tables; counts per Silver table."""
    root = root or fresh_dir(spark, "silver")
    raw = raw_tables(spark, folder)
    _, written = publish_silver_layer(spark, raw, root)
    return silver_counts(spark, written)


MERGED_TRIPS = "merged_viagem"


def upsert_latest_trips(spark: SparkSession, archives: DataFrame, root: str) -> str:
    """Merge the trip rows of these archives into the persistent merged trip table.

    The table keyed by trip id keeps, per id, the rows of the most recently arrived
    archive. New rows and the current table are merged with the same latest-wins rule and
    published as a new run, so applying deliveries one at a time gives the same table as
    applying them together, and applying the same archives again changes nothing.
    """
    new_rows = trip_records(archives, ("path", "modificationTime"))
    if latest_run(spark, root) is not None:
        current = read_published(spark, root, MERGED_TRIPS).drop("id_viagem")
        new_rows = new_rows.unionByName(current)
    return publish(spark, root, {MERGED_TRIPS: latest_trip_rows(new_rows)})
