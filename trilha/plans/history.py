"""How trips changed from delivery to delivery, and what that did to reported spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions.text import clean_text
from trilha.operators.rules import VIOLATIONS
from trilha.plans.ingest import trip_records
from trilha.plans.silver import typed_trips
from trilha.session import fresh_dir
from trilha.sinks.snapshot import publish, read_published
from trilha.sinks.staging import staged
from trilha.sources.archives import read_archives
from trilha.specs import RAW_VIAGEM

TRIP_FIELDS = [c for c, _ in RAW_VIAGEM]


def trip_versions(trips: DataFrame) -> DataFrame:
    """Each trip id's delivered versions, one row per distinct record.

    trips has raw trip rows with path and modificationTime. An archive starts a version when its set of
    records of the id differs from that of the archive before, so a delivery sent again adds none. Sets
    are compared by their size and two sums of 64-bit row hashes, which need no list of records.
    """
    own = trips.withColumn("id_viagem", clean_text(TRIP_FIELDS[0])).filter("id_viagem IS NOT NULL").distinct()
    records = staged(own, "delivered-trips")
    marks = [F.xxhash64(*TRIP_FIELDS), F.xxhash64(F.lit(1), *TRIP_FIELDS)]
    contents = F.struct(F.count(F.lit(1)), *[F.sum(mark.cast("decimal(20,0)")) for mark in marks])
    deliveries = records.groupBy("id_viagem", "modificationTime", "path").agg(contents.alias("contents"))
    arrival = Window.partitionBy("id_viagem").orderBy("modificationTime", "path")
    changed = deliveries.withColumn("before", F.lag("contents").over(arrival)).filter("before IS NULL OR before != contents")
    versions = changed.select(
        "id_viagem", "path", F.col("modificationTime").alias("valid_from"),
        F.row_number().over(arrival).alias("version"), F.lead("modificationTime").over(arrival).alias("valid_to"),
    )
    return records.join(versions, ["id_viagem", "path"]).select("id_viagem", "version", "path", "valid_from", "valid_to", *TRIP_FIELDS)


def trip_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every delivered version of every trip with the period in which it was current; returns the table."""
    root = root or fresh_dir(spark, "trip_history")
    trips = trip_records(read_archives(spark, folder), ("path", "modificationTime"))
    run = publish(spark, root, {"trip_versions": trip_versions(trips)})
    return read_published(spark, root, "trip_versions", run)


def spend_restatements(versions: DataFrame) -> DataFrame:
    """Per agency and day on which its reported spending changed: trips and spending at the day's end,
    and the part of the change that comes from trips first delivered on an earlier day.

    A trip counts while its version in force is one record that passes the trip rules.
    """
    counted = F.struct("nome_orgao_superior", F.coalesce("valor_total", F.lit(0)).cast("decimal(12,2)").alias("value"))
    typed = typed_trips(versions, keep=("version", "valid_from")).select(
        "id_viagem", "version", F.to_date("valid_from").alias("as_of"), F.when(F.size(VIOLATIONS) == 0, counted).alias("counted")
    )
    alone = F.when(F.count(F.lit(1)) == 1, F.min("counted")).alias("counted")
    each = typed.groupBy("id_viagem", "version", "as_of").agg(alone)
    at_day_end = each.groupBy("id_viagem", "as_of").agg(F.max_by(F.struct("counted"), "version")["counted"].alias("now"))
    days = Window.partitionBy("id_viagem").orderBy("as_of")
    changes = at_day_end.withColumns({"before": F.lag("now").over(days), "known": F.row_number().over(days) > 1})

    def entry(counted: str, sign: int):
        return F.struct(F.lit(sign).alias("trips"), (sign * F.col(counted)["value"]).alias("value"), F.col(counted)["nome_orgao_superior"].alias("nome_orgao_superior"))

    entries = F.filter(F.array(entry("now", 1), entry("before", -1)), lambda e: e["value"].isNotNull())
    totals = changes.select("as_of", "known", F.inline(entries)).groupBy("nome_orgao_superior", "as_of").agg(
        F.sum("trips").alias("trips"), F.sum("value").alias("value"), F.coalesce(F.sum(F.when(F.col("known"), F.col("value"))), F.lit(0)).alias("restated")
    )
    so_far = Window.partitionBy("nome_orgao_superior").orderBy("as_of")  # one row per agency and day
    return totals.filter("trips != 0 OR value != 0").select(
        "nome_orgao_superior", "as_of", F.sum("trips").over(so_far).cast("bigint").alias("trips"),
        F.sum("value").over(so_far).cast("decimal(22,2)").alias("total_value"), F.col("restated").cast("decimal(22,2)").alias("restated_value"),
    )


def agency_spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What the spending report said at the end of each day, and how much later deliveries changed it."""
    trips = trip_records(read_archives(spark, folder), ("path", "modificationTime"))
    return spend_restatements(staged(trip_versions(trips), "trip-versions"))
