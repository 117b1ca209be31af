"""The agency spend report, kept current while archives arrive, from one state per trip id.

A trip counts only while its id has occurred once, over all deliveries. The stream's state holds, per
id, how often it occurred and what its first row says, so no batch reads earlier deliveries. Each
batch yields the ids it touched, and those change the published report: a new trip is added, and a trip
whose id occurs again is taken out.

To know that a repeated id counted until now, the state also sums the times of the batches its rows
came in. If all but the first row came in this batch, the id had one row before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans.ingest import trip_records
from trilha.plans.silver import typed_trips
from trilha.session import fresh_dir, run_id
from trilha.sinks.snapshot import latest_run, publish, read_published
from trilha.sinks.tables import append_once, appended_rows
from trilha.streaming.deliveries import ARCHIVE_TABLE, archive_stream, drain

STATE = "trip_state"
REPORT = "agency_report"
FACTS = ("nome_orgao_superior", "valor_total", "duracao_dias")
# Sums per agency; the last two tell a sum of nothing (NULL) from a sum of zeros.
SUMS = {"trips": "bigint", "total_value": "decimal(22,2)", "total_days": "bigint", "valued": "bigint", "timed": "bigint"}


def trip_states(archives: DataFrame) -> DataFrame:
    """Per cleaned trip id of a stream of archives: occurrences, the first row's facts, and batch times."""
    trips = typed_trips(trip_records(archives, ())).filter("id_viagem IS NOT NULL")
    seen = F.unix_millis(F.current_timestamp())  # the same for all rows of a batch, also when it is replayed
    row = F.struct(seen.alias("seen"), (F.size("violations") == 0).alias("row_ok"), *FACTS)
    return (
        trips.select("id_viagem", row.alias("row")).groupBy("id_viagem")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("row").alias("first"), F.sum(F.col("row.seen").cast("decimal(18,0)")).alias("times"))
        .withColumn("now", F.unix_millis(F.current_timestamp()))
    )


def _contributions(changes: DataFrame, sign: int) -> DataFrame:
    """What the first rows of these ids add to their agencies, or take away."""
    facts = changes.filter("first.row_ok").select("first.*")
    sums = {
        "trips": F.count(F.lit(1)), "total_value": F.coalesce(F.sum("valor_total"), F.lit(0)),
        "total_days": F.coalesce(F.sum("duracao_dias"), F.lit(0)), "valued": F.count("valor_total"), "timed": F.count("duracao_dias"),
    }
    return facts.groupBy("nome_orgao_superior").agg(*[(sign * total).cast(SUMS[name]).alias(name) for name, total in sums.items()])


def update_report(spark: SparkSession, changes: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch's changed states to the state table, then publish the report they lead to."""
    folder = append_once(spark, root, {STATE: changes}, f"batch {batch_id}")
    number = f"{batch_id:012d}"
    previous = latest_run(spark, root)
    if previous is not None and previous.startswith(number):
        return  # published before a failure
    changes = appended_rows(spark, root, STATE, folder)
    now = changes.agg(F.max("now")).first()[0]
    before = read_published(spark, root, REPORT, previous) if previous is not None else None
    clock = before.agg(F.max("clock")).first()[0] if before is not None else None
    if clock is not None and now is not None and now <= clock:  # the clock was set back, so times tell nothing
        parts = [_contributions(trip_state(spark, root).filter("occurrences = 1"), 1)]
    else:
        counted_before = F.expr("first.seen < now AND times = first.seen + (occurrences - 1) * now")
        parts = [_contributions(changes.filter("occurrences = 1"), 1), _contributions(changes.filter(F.col("occurrences") > 1).filter(counted_before), -1)]
        parts += [before.select("nome_orgao_superior", *SUMS)] if before is not None else []
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    report = rows.groupBy("nome_orgao_superior").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
    latest = max(filter(None, (clock, now)), default=0)
    publish(spark, root, {REPORT: report.withColumn("clock", F.lit(latest).cast("bigint"))}, f"{number}-{run_id()}")


def trip_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every trip id."""
    latest = F.max_by(F.struct("occurrences", "first"), "occurrences").alias("state")  # a state only changes with another row
    return appended_rows(spark, root, STATE).groupBy("id_viagem").agg(latest).select("id_viagem", "state.*")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as published after the last batch."""
    return read_published(spark, root, REPORT).filter("trips > 0").select(
        "nome_orgao_superior", "trips", F.when(F.col("valued") > 0, F.col("total_value")).alias("total_value"),
        F.when(F.col("timed") > 0, F.col("total_days")).alias("total_days"),
    )


def run_agency_report(spark: SparkSession, source: str, root: str, **options) -> None:
    """Keep the report under root current until the source is drained; options as for archive_stream."""
    states = trip_states(archive_stream(spark, source, **options))
    drain(states, lambda changes, batch_id: update_report(spark, changes, root, batch_id), root)


def stream_agency_spend_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's archives and keep the agency spend report current after each
    batch; the report as published after the last batch. A call with the root of an earlier one resumes."""
    root = root or fresh_dir(spark, "agency_report")
    run_agency_report(spark, f"{folder}/{ARCHIVE_TABLE}", root, glob="*.parquet")
    return read_report(spark, root)


def agency_report_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's archives into the report; the state it ends with, one row per trip id."""
    root = root or fresh_dir(spark, "agency_report")
    run_agency_report(spark, f"{folder}/{ARCHIVE_TABLE}", root, glob="*.parquet")
    accepted = (F.col("occurrences") == 1) & F.col("first.row_ok")
    return trip_state(spark, root).select(
        "id_viagem", F.col("occurrences").cast("bigint").alias("occurrences"), accepted.alias("accepted"),
        *[F.when(accepted, F.col(f"first.{fact}")).alias(fact) for fact in FACTS],
    )
