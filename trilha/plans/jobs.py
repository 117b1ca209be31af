"""Jobs that publish their result as tables and return what they published.

Each job builds its tables with the plans in this package, publishes them together
through sinks.snapshot (all tables of a run or none) under `root`, and returns the main
table read back from the committed run. When no root is given, a fresh folder under the
shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.rules import VIOLATIONS, accepted
from trilha.plans import children, load, reports
from trilha.plans.silver import RAW_ID, TRIP_COLUMNS, number_rows, numbered_child_rows, trip_rows, typed_trips
from trilha.session import fresh_dir
from trilha.sinks.snapshot import publish, read_published
from trilha.sinks.staging import split_by_verdict, staged, with_staged_primary_key
from trilha.sources.archives import read_archives, staged_members
from trilha.sources.raw import read_raw
from trilha.specs import SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO, SilverTable


def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return root or fresh_dir(spark, purpose)


def agency_spend_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the flagship agency report as a table; returns the published table."""
    root = _root(spark, root, "agency_spend_summary")
    run = publish(spark, root, {"agency_spend_summary": reports.agency_spend_summary(spark, folder)})
    return read_published(spark, root, "agency_spend_summary", run)


def _quarantine(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(F.col(RAW_ID).alias("raw_id"), *columns, VIOLATIONS)


def build_silver_viagem(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the typed trip table and its quarantine together; returns the trip table.

    Rows are typed once and staged by verdict, so accepted and rejected rows always add up
    to the input.
    """
    root = _root(spark, root, "silver_viagem")
    typed = with_staged_primary_key(typed_trips(read_raw(spark, folder, "raw_viagem")), "id_viagem")
    trips, refused = split_by_verdict(typed, "typed-trips")
    run = publish(spark, root, {"silver_viagem": trips.select(*TRIP_COLUMNS), "quarantine_viagem": _quarantine(refused, TRIP_COLUMNS)})
    return read_published(spark, root, "silver_viagem", run)


def _build_child(spark: SparkSession, folder: str, spec: SilverTable, root: str | None) -> DataFrame:
    root = _root(spark, root, spec.name)
    trips = staged(accepted(trip_rows(read_raw(spark, folder, "raw_viagem"))).select("id_viagem"), "trip-ids")
    raw = read_raw(spark, folder, spec.raw, positioned=True)
    rows, refused = split_by_verdict(numbered_child_rows(raw, spec, trips), f"typed-{spec.name}")
    numbered = number_rows(rows, spec, raw).select(spec.identity, *spec.column_names)
    suffix = spec.name.split("_", 1)[1]
    run = publish(spark, root, {spec.name: numbered, f"quarantine_{suffix}": _quarantine(refused, spec.column_names)})
    return read_published(spark, root, spec.name, run)


def build_silver_pagamento(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the typed payment table and its quarantine; returns the payment table."""
    return _build_child(spark, folder, SILVER_PAGAMENTO, root)


def build_silver_passagem(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the typed ticket table and its quarantine; returns the ticket table."""
    return _build_child(spark, folder, SILVER_PASSAGEM, root)


def build_silver_trecho(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the typed leg table and its quarantine; returns the leg table."""
    return _build_child(spark, folder, SILVER_TRECHO, root)


def build_silver_layer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish all four Silver tables and their quarantines together; counts per table."""
    return load.build_and_publish_silver(spark, folder, _root(spark, root, "silver_layer"))


def build_gold_layer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the spending cube over all four typed tables as the Gold table; returns it."""
    root = _root(spark, root, "gold_layer")
    run = publish(spark, root, {"gold_spending": children.spending_cube(spark, folder)})
    return read_published(spark, root, "gold_spending", run)


def merge_deliveries_latest_wins(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the trip rows of all valid deliveries into the merged trip table, latest
    archive wins; returns the merged table."""
    root = _root(spark, root, "merged_viagem")
    run = load.upsert_latest_trips(spark, read_archives(spark, folder), root)
    return read_published(spark, root, load.MERGED_TRIPS, run)


def expand_archives(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """List every archive member, and stage the members of safe, readable archives.

    The staged table (path, member, resolved name, size, bytes) is published with the
    listing, in a fresh location per run, so later steps read members without opening
    archives again.
    """
    from trilha.plans.ingest import expand_archives_of

    root = _root(spark, root, "expanded_archives")
    archives = read_archives(spark, folder)
    run = publish(spark, root, {"members": expand_archives_of(archives), "staged_members": staged_members(archives)})
    return read_published(spark, root, "members", run)
