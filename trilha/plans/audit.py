"""The audit case list: accepted trips that any of the trip checks flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans import children, load, reports
from trilha.plans.silverset import Silver
from trilha.session import fresh_dir

# Each check and the columns of its result that name trips.
CHECKS = (
    (children.cancelled_trips_with_payments, ("id_viagem",)),
    (children.late_ticket_purchases, ("id_viagem",)),
    (children.leg_itinerary_gaps, ("id_viagem",)),
    (children.legs_outside_trip_period, ("id_viagem",)),
    (reports.overlapping_traveller_trips, ("id_a", "id_b")),
    (children.per_diem_count_check, ("id_viagem",)),
    (reports.spend_outliers_by_agency, ("id_viagem",)),
    (children.ticket_value_reconciliation, ("id_viagem",)),
    (children.trip_payment_reconciliation, ("id_viagem",)),
)


def findings_of(spark: SparkSession, silver: Silver) -> DataFrame:
    """Each flagged trip with the names of the checks that flag it, ascending."""
    found = []
    for check, columns in CHECKS:
        rows = check(spark, silver)
        found += [rows.select(F.col(c).alias("id_viagem"), F.lit(check.__name__).alias("finding")) for c in columns]
    # a set holds each check once at every step, so a trip with many flagged legs stays small
    per_trip = reduce(DataFrame.unionByName, found).groupBy("id_viagem").agg(F.array_sort(F.collect_set("finding")).alias("findings"))
    return silver.trips.select("id_viagem", "nome_orgao_superior", "nome_viajante", "valor_total").join(per_trip, "id_viagem")


def trip_audit_findings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the typed tables once under root, run every check on them, and list the flagged trips."""
    root = root or fresh_dir(spark, "audited_silver")
    load.build_and_publish_silver(spark, folder, root)
    return findings_of(spark, Silver.from_published(spark, root))
