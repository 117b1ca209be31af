"""Reports over accepted trips (the typed trip table).

Each report reads raw trips, builds the accepted trip table (see plans.silver) and
aggregates it. Aggregates are hash aggregates with map-side partial combining, so a hot
agency (one agency may hold a third of all trips) costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions.text import STRIP_CHARS, equals_ignore_case
from trilha.plans.silverset import as_silver
from trilha.sources.raw import read_raw
from trilha.specs import CONFIDENTIAL_NAME, NOT_CARRIED_OUT

AGENCY = "nome_orgao_superior"


def trips(spark: SparkSession, folder) -> DataFrame:
    """Accepted trips of a raw table folder, or of a Silver source."""
    return as_silver(spark, folder).trips


def agency_spend_summary_of(silver_viagem: DataFrame) -> DataFrame:
    return silver_viagem.groupBy(AGENCY).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("valor_total").alias("total_value"),
        F.sum("duracao_dias").cast("bigint").alias("total_days"),
    )


def agency_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: accepted trips, total spend and total travel days per top-level agency."""
    return agency_spend_summary_of(trips(spark, folder))


def monthly_agency_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips and spend per agency and month of trip start."""
    return (
        trips(spark, folder)
        .groupBy(AGENCY, F.trunc("data_inicio", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("valor_total").alias("total_value"))
    )


def agency_cumulative_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of accepted trip spending per agency, day by day of trip start.

    The window runs over the (agency, day) aggregate, which has at most one row per
    agency and calendar day, so its partitions stay small however many trips there are.
    """
    daily = (
        trips(spark, folder)
        .filter(F.col("data_inicio").isNotNull())
        .groupBy(AGENCY, "data_inicio")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("valor_total"), F.lit(0).cast("decimal(22,2)")).alias("day_value"),
        )
    )
    running = Window.partitionBy(AGENCY).orderBy("data_inicio").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn(
        "cumulative_value", F.sum("day_value").over(running).cast("decimal(32,2)")
    )


def trip_status_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips and spend per agency and reported status."""
    return (
        trips(spark, folder)
        .groupBy(AGENCY, "situacao")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("valor_total").alias("total_value"))
    )


def urgent_trip_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips flagged urgent per agency, and their share."""
    return (
        trips(spark, folder)
        .groupBy(AGENCY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(equals_ignore_case("viagem_urgente", "SIM")).alias("urgent"),
        )
        .withColumn("urgent_share", F.col("urgent").cast("double") / F.col("trips").cast("double"))
    )


def confidential_trip_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose traveller identity is withheld, and what they cost, per agency."""
    hidden = equals_ignore_case("nome_viajante", CONFIDENTIAL_NAME)
    return (
        trips(spark, folder)
        .groupBy(AGENCY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(hidden).alias("confidential"),
            F.sum(F.when(hidden, F.col("valor_total"))).alias("confidential_value"),
        )
    )


def refund_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of gross travel spending returned as refunds, per agency."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    out = (
        trips(spark, folder)
        .groupBy(AGENCY)
        .agg(
            F.sum(z("valor_diarias") + z("valor_passagens") + z("valor_outros_gastos"))
            .cast("decimal(22,2)")
            .alias("gross"),
            F.sum(z("valor_devolucao")).cast("decimal(22,2)").alias("refunds"),
        )
    )
    return out.withColumn(
        "refund_share",
        F.when(F.col("gross") != 0, F.col("refunds").cast("double") / F.col("gross").cast("double")),
    )


def per_diem_rate_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Average per-diem spend per travel day, per agency."""
    return (
        trips(spark, folder)
        .filter(F.col("valor_diarias").isNotNull() & (F.col("duracao_dias") > 0))
        .groupBy(AGENCY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("duracao_dias").cast("bigint").alias("days"),
            F.sum("valor_diarias").cast("decimal(22,2)").alias("per_diem"),
        )
        .withColumn("rate", F.col("per_diem").cast("double") / F.col("days").cast("double"))
    )


def trip_duration_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of accepted trips by length in days."""
    return (
        trips(spark, folder)
        .groupBy("duracao_dias")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("valor_total").alias("total_value"))
    )


def top_trips_per_agency(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most expensive accepted trips of every agency.

    A row_number window filtered to rank <= k is planned with a partial group limit
    before the shuffle, so each map task sends at most k rows per agency and a hot
    agency never brings all its trips to one task.
    """
    order = [F.col("valor_total").desc(), F.col("id_viagem").asc()]
    ranked = (
        trips(spark, folder)
        .filter(F.col("valor_total").isNotNull())
        .select(AGENCY, "id_viagem", "valor_total", "nome_viajante", "data_inicio")
        .withColumn("rank", F.row_number().over(Window.partitionBy(AGENCY).orderBy(*order)))
        .filter(F.col("rank") <= k)
    )
    return ranked.select(AGENCY, F.col("rank").cast("int").alias("rank"), "id_viagem", "valor_total", "nome_viajante", "data_inicio")


def spend_outliers_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose total value is more than three population standard deviations
    above their agency's mean. The per-agency statistics are an aggregate,
    one row per agency, broadcast to the trips."""
    base = trips(spark, folder).filter(F.col("valor_total").isNotNull())
    stats = base.groupBy(AGENCY).agg(
        F.avg(F.col("valor_total").cast("double")).alias("agency_mean"),
        F.stddev_pop(F.col("valor_total").cast("double")).alias("agency_stddev"),
    )
    return (
        base.join(F.broadcast(stats), AGENCY)
        .filter(F.col("valor_total").cast("double") > F.col("agency_mean") + F.lit(3.0) * F.col("agency_stddev"))
        .select("id_viagem", AGENCY, "valor_total", "agency_mean", "agency_stddev")
    )


def approx_spend_percentiles_by_agency(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip total value per agency.

    percentile_approx keeps a bounded summary per group (relative rank error 1/accuracy),
    merged across partitions, so a hot agency never gathers its values in one place.
    """
    pct = F.percentile_approx(F.col("valor_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        trips(spark, folder)
        .filter(F.col("valor_total").isNotNull())
        .groupBy(AGENCY)
        .agg(F.count(F.lit(1)).alias("trips"), pct.alias("_p"))
        .select(AGENCY, "trips", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
    )


def approx_distinct_travellers_by_agency(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct named travellers per agency (HyperLogLog++ sketch per group)."""
    return (
        trips(spark, folder)
        .filter(F.col("nome_viajante").isNotNull())
        .groupBy(AGENCY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct("nome_viajante", rsd).alias("travellers"),
        )
    )


def _named(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("nome_viajante").isNotNull() & ~equals_ignore_case("nome_viajante", CONFIDENTIAL_NAME)
    )


def traveller_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, spend, active period and agencies for each named traveller."""
    return (
        _named(trips(spark, folder))
        .groupBy("nome_viajante")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("valor_total").alias("total_value"),
            F.min("data_inicio").alias("first_start"),
            F.max("data_inicio").alias("last_start"),
            F.count_distinct(AGENCY).alias("agencies"),
        )
    )


def trip_destinations_of(silver_viagem: DataFrame) -> DataFrame:
    """One row per destination listed in each trip's destination text ('City/UF, ...')."""
    strip = F.lit(STRIP_CHARS)
    pieces = F.filter(
        F.transform(F.split(F.col("destinos"), ","), lambda p: F.btrim(p, strip)),
        lambda p: p != F.lit(""),
    )
    exploded = silver_viagem.filter(F.col("destinos").isNotNull()).select(
        "id_viagem", "valor_total", F.posexplode(pieces).alias("_pos", "piece")
    )
    slash = F.length("piece") - F.locate("/", F.reverse("piece")) + F.lit(1)
    has_slash = F.instr("piece", "/") > 0
    city = F.when(has_slash, F.btrim(F.substring(F.col("piece"), F.lit(1), slash - F.lit(1)), strip)).otherwise(
        F.col("piece")
    )
    uf = F.when(has_slash, F.btrim(F.substring(F.col("piece"), slash + F.lit(1), F.lit(1 << 30)), strip))
    return exploded.select(
        "id_viagem",
        "valor_total",
        (F.col("_pos") + F.lit(1)).cast("int").alias("position"),
        F.nullif(city, F.lit("")).alias("city"),
        F.nullif(uf, F.lit("")).alias("uf"),
    )


def trip_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted trip's destination list split into one row per destination."""
    return trip_destinations_of(trips(spark, folder)).drop("valor_total")


def destination_uf_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips and spend per destination state (each trip once per state)."""
    per_trip = trip_destinations_of(trips(spark, folder)).select("uf", "id_viagem", "valor_total").dropDuplicates(
        ["uf", "id_viagem"]
    )
    return per_trip.groupBy("uf").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("valor_total").alias("total_value")
    )


def daily_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day, accepted trips under way and distinct travellers away.

    Each trip expands to one row per day it covers. The distinct-traveller count is exact:
    (day, traveller) pairs are de-duplicated by a shuffle on both columns, then counted per
    day, so no single group ever holds a day's whole list of travellers.
    """
    base = trips(spark, folder).filter(
        F.col("data_inicio").isNotNull()
        & F.col("data_fim").isNotNull()
        & (F.col("data_fim") >= F.col("data_inicio"))
    )
    days = base.select(
        F.explode(F.sequence("data_inicio", "data_fim")).alias("day"), "nome_viajante"
    )
    trip_counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("trips"))
    travellers = (
        days.filter(F.col("nome_viajante").isNotNull())
        .groupBy("day", "nome_viajante")
        .agg(F.lit(1).alias("_one"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("travellers"))
    )
    return trip_counts.join(travellers, "day", "left").select(
        "day", "trips", F.coalesce("travellers", F.lit(0)).cast("bigint").alias("travellers")
    )


def overlapping_traveller_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accepted trips by the same named traveller whose periods overlap.

    Two closed periods overlap exactly when the one that starts later starts on a day the
    other covers. Each trip's first day is looked up among the days covered by the same
    traveller's other trips (an equi-join on traveller and day), so candidates are the
    overlapping pairs themselves and the work grows with trip-days and pairs returned.
    Each pair is found from its later-starting trip, ties broken by id.
    """
    base = _named(trips(spark, folder)).filter(
        F.col("data_inicio").isNotNull()
        & F.col("data_fim").isNotNull()
        & (F.col("data_fim") >= F.col("data_inicio"))
    ).select("nome_viajante", "id_viagem", "data_inicio", "data_fim")
    covered = base.select(
        "nome_viajante",
        F.col("id_viagem").alias("e_id"),
        F.col("data_inicio").alias("e_start"),
        F.col("data_fim").alias("e_end"),
        F.explode(F.sequence("data_inicio", "data_fim")).alias("l_start"),
    )
    later = base.select(
        "nome_viajante", F.col("id_viagem").alias("l_id"), F.col("data_inicio").alias("l_start"), F.col("data_fim").alias("l_end")
    )
    starts_later = (F.col("e_start") < F.col("l_start")) | (
        (F.col("e_start") == F.col("l_start")) & (F.col("e_id") < F.col("l_id"))
    )
    met = later.join(covered, ["nome_viajante", "l_start"]).filter(starts_later)
    overlap = F.datediff(F.least("l_end", "e_end"), F.col("l_start")) + F.lit(1)
    return met.select(
        "nome_viajante",
        F.least("l_id", "e_id").alias("id_a"),
        F.greatest("l_id", "e_id").alias("id_b"),
        overlap.cast("int").alias("overlap_days"),
    )


def traveller_absence_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods in which each named traveller was away, over trips not reported as cancelled.

    Trips become one row per traveller and day, combined before any shuffle, so the window
    that finds unbroken runs sees a traveller's calendar days, however many trips there are.
    A trip's own figures sit on its first day.
    """
    carried_out = ~F.coalesce(equals_ignore_case("situacao", NOT_CARRIED_OUT), F.lit(False))
    base = _named(trips(spark, folder)).filter(carried_out & (F.col("data_fim") >= F.col("data_inicio")))
    starts = F.col("day") == F.col("data_inicio")
    days = (
        base.select("*", F.explode(F.sequence("data_inicio", "data_fim")).alias("day"))
        .groupBy("nome_viajante", "day")
        .agg(
            F.count_if(starts).alias("trips"),
            F.sum(F.when(starts, F.col("duracao_dias"))).alias("trip_days"),
            F.sum(F.when(starts, F.col("valor_diarias"))).alias("valor_diarias"),
        )
    )
    place = F.row_number().over(Window.partitionBy("nome_viajante").orderBy("day"))
    runs = days.withColumn("_run", F.date_sub("day", place)).groupBy("nome_viajante", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("trips").alias("trips"),
        F.sum("trip_days").alias("trip_days"),
        F.coalesce(F.sum("valor_diarias"), F.lit(0)).cast("decimal(20,2)").alias("valor_diarias"),
    )
    return runs.select(
        "nome_viajante", "first_day", "last_day", "days", "trips", "trip_days",
        (F.col("trip_days") - F.col("days")).alias("repeated_days"), "valor_diarias",
    )


def rejection_rate_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips per cleaned agency name, how many the trip rules reject, and the share.

    Rows without an agency name form the NULL group. A data team watches this to find
    agencies whose deliveries degrade.
    """
    from trilha.operators.rules import VIOLATIONS
    from trilha.plans.silver import trip_rows

    rows = trip_rows(read_raw(spark, folder, "raw_viagem"))
    return (
        rows.groupBy(AGENCY)
        .agg(
            F.count(F.lit(1)).alias("raw_trips"),
            F.count_if(F.size(VIOLATIONS) > 0).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected").cast("double") / F.col("raw_trips").cast("double"))
    )
