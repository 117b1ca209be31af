"""Reports over accepted payments, tickets and legs, alone or with their trip.

Children are brought to trip grain by aggregating each child table on its own before
any join, never by joining two child tables (which would multiply rows). Where a report
needs trip attributes, the foreign-key join that accepts a child row already carries
them, so no second shuffle of the child table is needed.

One trip may own a large share of all legs (a long mission). Aggregates combine on the
map side, and joins and ordered scans over a trip's legs are cut into blocks of leg
numbers, so no task sees the whole trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions.text import equals_ignore_case
from trilha.plans.silver import LEG_BLOCK_BITS
from trilha.plans.silverset import as_silver
from trilha.specs import NOT_CARRIED_OUT, SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO, SilverTable

AGENCY = "nome_orgao_superior"


def _trips(spark: SparkSession, folder) -> DataFrame:
    return as_silver(spark, folder).trips


def accepted_child(
    spark: SparkSession, folder, spec: SilverTable, carry: tuple[str, ...] = (), trips: DataFrame | None = None
) -> DataFrame:
    """Accepted rows of one child table (unnumbered), with trip columns in carry.

    folder is a raw table folder or a Silver source (see plans.silverset)."""
    return as_silver(spark, folder).child(spec, carry, trips)


def payments(spark, folder, carry=(), trips=None):
    return accepted_child(spark, folder, SILVER_PAGAMENTO, carry, trips)


def tickets(spark, folder, carry=(), trips=None):
    return accepted_child(spark, folder, SILVER_PASSAGEM, carry, trips)


def legs(spark, folder, carry=(), trips=None):
    return accepted_child(spark, folder, SILVER_TRECHO, carry, trips)


def _count() -> Column:
    return F.count(F.lit(1))


# --- trip grain -------------------------------------------------------------------------


def trip_child_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted trip: accepted payments, tickets and legs, and the amount paid."""
    trips = _trips(spark, folder)
    pay = payments(spark, folder, trips=trips).groupBy("id_viagem").agg(
        _count().alias("payments"), F.sum("valor").alias("paid")
    )
    tkt = tickets(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("tickets"))
    leg = legs(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("legs"))
    out = trips.select("id_viagem")
    for part in (pay, tkt, leg):
        out = out.join(part, "id_viagem", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id_viagem",
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce("tickets", zero).alias("tickets"),
        F.coalesce("legs", zero).alias("legs"),
        "paid",
    )


def spending_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, spending, payments, tickets and legs by agency, month of start and status, with all subtotals.

    Children are counted per trip, trips per combination of the three dimensions, and only
    those combinations are expanded to subtotals. grouped_by names a row's dimensions.
    """
    dimensions, zero = [AGENCY, "month", "situacao"], F.lit(0)
    trips = _trips(spark, folder)
    fare = F.coalesce("valor_passagem", zero) + F.coalesce("taxa_servico", zero)
    parts = (
        payments(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("payments"), F.sum("valor").alias("paid")),
        tickets(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("tickets"), F.sum(fare).alias("ticketed")),
        legs(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("legs")),
    )
    per_trip = trips.select("id_viagem", AGENCY, F.trunc("data_inicio", "month").alias("month"), "situacao", F.col("valor_total").alias("total_value"))
    for part in parts:
        per_trip = per_trip.join(part, "id_viagem", "left")
    types = {
        "trips": "bigint", "total_value": "decimal(22,2)", "payments": "bigint", "paid": "decimal(22,2)",
        "tickets": "bigint", "ticketed": "decimal(22,2)", "legs": "bigint",
    }
    sums = [F.coalesce(F.sum(c), zero).cast(t).alias(c) for c, t in types.items()]
    cells = per_trip.withColumn("trips", F.lit(1)).groupBy(*dimensions).agg(*sums)
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]).alias("grouped_by")
    return cells.cube(*dimensions).agg(named, *sums).select("grouped_by", *dimensions, *types)


def cancelled_trips_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips reported as not carried out that still have accepted payments."""
    trips = _trips(spark, folder)
    pay = (
        payments(spark, folder, trips=trips)
        .groupBy("id_viagem")
        .agg(_count().alias("payments"), F.sum("valor").alias("paid"))
    )
    cancelled = trips.filter(equals_ignore_case("situacao", NOT_CARRIED_OUT)).select(
        "id_viagem", AGENCY, "valor_devolucao"
    )
    return cancelled.join(pay, "id_viagem").select("id_viagem", AGENCY, "payments", "paid", "valor_devolucao")


def trip_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose declared total differs from the sum of their accepted payments."""
    trips = _trips(spark, folder)
    pay = (
        payments(spark, folder, trips=trips)
        .groupBy("id_viagem")
        .agg(F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(20,2)").alias("paid"))
    )
    out = trips.select("id_viagem", "valor_total").join(pay, "id_viagem")
    diff = (F.col("paid") - F.coalesce(F.col("valor_total"), F.lit(0))).cast("decimal(22,2)")
    return out.withColumn("difference", diff).filter(F.col("difference") != 0)


def ticket_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose declared ticket spend differs from their tickets' fares plus fees."""
    trips = _trips(spark, folder)
    z = F.lit(0)
    tkt = (
        tickets(spark, folder, trips=trips)
        .groupBy("id_viagem")
        .agg(
            _count().alias("tickets"),
            F.sum(F.coalesce("valor_passagem", z) + F.coalesce("taxa_servico", z)).cast("decimal(21,2)").alias("ticketed"),
        )
    )
    out = trips.select("id_viagem", F.coalesce("valor_passagens", z).cast("decimal(10,2)").alias("declared")).join(
        tkt, "id_viagem"
    )
    return out.withColumn("difference", (F.col("ticketed") - F.col("declared")).cast("decimal(22,2)")).filter(
        F.col("difference") != 0
    ).select("id_viagem", "declared", "tickets", "ticketed", "difference")


def per_diem_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose accepted legs claim more per-diem days than the trip lasts."""
    trips = _trips(spark, folder)
    leg = (
        legs(spark, folder, trips=trips)
        .groupBy("id_viagem")
        .agg(_count().alias("legs"), F.sum(F.coalesce("numero_diarias", F.lit(0))).cast("decimal(20,2)").alias("claimed"))
    )
    return (
        trips.filter(F.col("duracao_dias").isNotNull())
        .select("id_viagem", "duracao_dias")
        .join(leg, "id_viagem")
        .filter(F.col("claimed") > F.col("duracao_dias"))
        .select("id_viagem", "duracao_dias", "legs", "claimed")
    )


def legs_per_trip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many accepted trips have 0, 1, 2, ... accepted legs."""
    trips = _trips(spark, folder)
    leg = legs(spark, folder, trips=trips).groupBy("id_viagem").agg(_count().alias("legs"))
    per_trip = trips.select("id_viagem").join(leg, "id_viagem", "left").select(
        F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs")
    )
    return per_trip.groupBy("legs").agg(_count().alias("trips"))


# --- payments ---------------------------------------------------------------------------


def paying_unit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, amounts, trips served and payment types per paying management unit.

    The types are collected as a set, so a unit's list holds each type once at every step.
    """
    return payments(spark, folder).groupBy("nome_ug_pagadora").agg(
        _count().alias("payments"),
        F.count_distinct("id_viagem").alias("trips"),
        F.sum("valor").alias("total"),
        F.array_sort(F.collect_set("tipo_pagamento")).alias("types"),
    )


def payment_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amounts per paying agency and payment type."""
    return (
        payments(spark, folder)
        .groupBy("nome_orgao_pagador", "tipo_pagamento")
        .agg(_count().alias("payments"), F.sum("valor").alias("total"))
    )


def payer_agency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made by an agency other than the trip's own, per (trip agency, payer)."""
    pay = payments(spark, folder, carry=(AGENCY,))
    return (
        pay.filter(F.col("nome_orgao_pagador").isNotNull() & (F.col("nome_orgao_pagador") != F.col(AGENCY)))
        .groupBy(F.col(AGENCY).alias("trip_agency"), F.col("nome_orgao_pagador").alias("payer_agency"))
        .agg(_count().alias("payments"), F.sum("valor").alias("total"))
    )


# --- tickets ----------------------------------------------------------------------------


def spend_by_transport_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, fares and fees per means of transport."""
    return (
        tickets(spark, folder)
        .groupBy("meio_transporte")
        .agg(_count().alias("tickets"), F.sum("valor_passagem").alias("fares"), F.sum("taxa_servico").alias("fees"))
    )


def late_ticket_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted tickets bought after their trip had started."""
    tkt = tickets(spark, folder, carry=(AGENCY, "data_inicio"))
    return tkt.filter(F.col("data_emissao") > F.col("data_inicio")).select(
        "id_viagem",
        AGENCY,
        "data_emissao",
        "data_inicio",
        F.datediff("data_emissao", "data_inicio").cast("int").alias("days_late"),
    )


def ticket_purchase_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How far ahead of departure each agency buys tickets."""
    tkt = tickets(spark, folder, carry=(AGENCY, "data_inicio")).filter(
        F.col("data_emissao").isNotNull() & F.col("data_inicio").isNotNull()
    )
    lead = F.datediff("data_inicio", "data_emissao")
    return tkt.select(AGENCY, lead.alias("lead")).groupBy(AGENCY).agg(
        _count().alias("tickets"),
        F.avg(F.col("lead").cast("double")).alias("avg_lead"),
        F.min("lead").cast("int").alias("min_lead"),
        F.max("lead").cast("int").alias("max_lead"),
        F.count_if(F.col("lead") < 0).alias("late"),
        F.count_if((F.col("lead") >= 0) & (F.col("lead") < 10)).alias("short_notice"),
    )


def short_notice_fare_premium(spark: SparkSession, folder: str, early_days: int = 10) -> DataFrame:
    """Per route, what tickets bought less than early_days ahead cost above the median early fare.

    The exact median combines counts per distinct fare before the shuffle, so a busy route
    never brings its tickets to one task.
    """
    route = ["meio_transporte", "cidade_origem_ida", "uf_origem_ida", "cidade_destino_ida", "uf_destino_ida"]
    early = F.datediff("data_inicio", "data_emissao") >= early_days
    tkt = tickets(spark, folder, carry=("data_inicio",)).filter(early.isNotNull() & F.col("valor_passagem").isNotNull())
    early_fare, short_fare = F.when(early, F.col("valor_passagem")), F.when(~early, F.col("valor_passagem"))
    out = tkt.groupBy(*route).agg(
        F.count(early_fare).alias("early_tickets"),
        F.count(short_fare).alias("short_tickets"),
        F.percentile(early_fare, 0.5).cast("decimal(11,3)").alias("early_median"),
        F.percentile(short_fare, 0.5).cast("decimal(11,3)").alias("short_median"),
        F.sum(short_fare).alias("_short_total"),
    )
    usual = F.col("short_tickets").cast("decimal(18,0)") * F.col("early_median")
    return (
        out.filter((F.col("early_tickets") > 0) & (F.col("short_tickets") > 0))
        .withColumn("extra_cost", (F.col("_short_total") - usual).cast("decimal(23,3)"))
        .drop("_short_total")
    )


# --- legs -------------------------------------------------------------------------------


def route_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted legs, trips and per-diem days per origin, destination and transport."""
    keys = ["origem_uf", "origem_cidade", "destino_uf", "destino_cidade", "meio_transporte"]
    return legs(spark, folder).groupBy(*keys).agg(
        _count().alias("legs"),
        F.count_distinct("id_viagem").alias("trips"),
        F.sum("numero_diarias").alias("per_diem"),
    )


def top_destination_cities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k destination cities reached by the most accepted legs.

    The ordering and limit run over the per-city aggregate (take-ordered keeps k rows per
    partition), and ranks are numbered over those k rows only.
    """
    per_city = (
        legs(spark, folder)
        .filter(F.col("destino_cidade").isNotNull())
        .groupBy("destino_cidade", "destino_uf")
        .agg(_count().alias("legs"), F.count_distinct("id_viagem").alias("trips"))
    )
    order = [F.col("legs").desc(), F.col("destino_cidade").asc(), F.col("destino_uf").asc_nulls_last()]
    top = per_city.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "destino_cidade", "destino_uf", "legs", "trips"
    )


def approx_frequent_routes(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """City-to-city routes carrying at least `support` of all accepted legs.

    Counts are exact (a hash aggregate over routes, combined on the map side), which meets
    any error bound; the total is a scalar subquery over the same legs.
    """
    leg = legs(spark, folder)
    keys = ["origem_cidade", "origem_uf", "destino_cidade", "destino_uf"]
    per_route = leg.groupBy(*keys).agg(_count().alias("legs"))
    total = leg.agg(_count()).scalar()
    return per_route.filter(F.col("legs") >= total * F.lit(support))


def leg_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose accepted leg numbers do not run 1..n without gaps."""
    return (
        legs(spark, folder)
        .filter(F.col("sequencia_trecho").isNotNull())
        .groupBy("id_viagem")
        .agg(_count().alias("legs"), F.min("sequencia_trecho").alias("min_seq"), F.max("sequencia_trecho").alias("max_seq"))
        .filter((F.col("min_seq") != 1) | (F.col("max_seq") != F.col("legs")))
    )


def legs_outside_trip_period(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted legs dated before their trip starts or after it ends."""
    leg = legs(spark, folder, carry=("data_inicio", "data_fim"))
    outside = (F.col("origem_data") < F.col("data_inicio")) | (F.col("destino_data") > F.col("data_fim"))
    return leg.filter(F.coalesce(outside, F.lit(False))).select(
        "id_viagem", "sequencia_trecho", "origem_data", "destino_data", "data_inicio", "data_fim"
    )


def leg_itinerary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Legs that do not end where the next leg of the same trip starts.

    The next leg is found in two levels so that a trip with millions of legs never lands
    in one task: inside each block of 1024 leg numbers a window gives the next leg; the
    last leg of a block takes the first leg of the trip's next non-empty block, found by a
    window over one row per block.
    """
    leg = (
        legs(spark, folder)
        .filter(F.col("sequencia_trecho").isNotNull())
        .select(
            "id_viagem",
            "sequencia_trecho",
            "origem_cidade",
            "origem_uf",
            "destino_cidade",
            "destino_uf",
            F.shiftright("sequencia_trecho", LEG_BLOCK_BITS).alias("_block"),
        )
    )
    in_block = Window.partitionBy("id_viagem", "_block").orderBy("sequencia_trecho")
    nxt = leg.select(
        "*",
        F.lead("sequencia_trecho").over(in_block).alias("next_sequencia"),
        F.lead("origem_cidade").over(in_block).alias("next_origem_cidade"),
        F.lead("origem_uf").over(in_block).alias("next_origem_uf"),
        F.lag("sequencia_trecho").over(in_block).isNull().alias("_first_in_block"),
    )
    # the first leg of each block, from the same window pass (the legs are shuffled once)
    firsts = nxt.filter("_first_in_block").select(
        "id_viagem", "_block", F.struct("sequencia_trecho", "origem_cidade", "origem_uf").alias("_first")
    )
    by_block = Window.partitionBy("id_viagem").orderBy("_block")
    following = firsts.select(
        "id_viagem", "_block", F.lead("_first").over(by_block).alias("_following")
    ).filter(F.col("_following").isNotNull())
    inner = nxt.filter(F.col("next_sequencia").isNotNull()).drop("_first_in_block")
    edge = (
        nxt.filter(F.col("next_sequencia").isNull())
        .drop("next_sequencia", "next_origem_cidade", "next_origem_uf", "_first_in_block")
        .join(following, ["id_viagem", "_block"])
        .select(
            *leg.columns,
            F.col("_following.sequencia_trecho").alias("next_sequencia"),
            F.col("_following.origem_cidade").alias("next_origem_cidade"),
            F.col("_following.origem_uf").alias("next_origem_uf"),
        )
    )
    pairs = inner.unionByName(edge)
    same = F.col("destino_cidade").eqNullSafe(F.col("next_origem_cidade")) & F.col("destino_uf").eqNullSafe(
        F.col("next_origem_uf")
    )
    return pairs.filter(~same).select(
        "id_viagem",
        "sequencia_trecho",
        F.col("next_sequencia").cast("int").alias("next_sequencia"),
        "destino_cidade",
        "destino_uf",
        "next_origem_cidade",
        "next_origem_uf",
    )


def city_connectivity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cities grouped into networks connected by accepted legs, in either direction.

    A city is a (cidade, uf) pair with a named city; the component is named by its
    smallest member 'cidade/uf', and size counts its cities.
    """
    from trilha.operators.graph import connected_components
    from trilha.session import checkpoint_root

    checkpoint_root(spark)
    leg = (
        legs(spark, folder)
        .select("origem_cidade", "origem_uf", "destino_cidade", "destino_uf")
        .distinct()
        .checkpoint(eager=True)
    )

    def key(c, u):
        return F.to_json(F.struct(F.col(c).alias("c"), F.col(u).alias("u")))

    ends = leg.select(F.col("origem_cidade").alias("cidade"), F.col("origem_uf").alias("uf")).unionByName(
        leg.select(F.col("destino_cidade").alias("cidade"), F.col("destino_uf").alias("uf"))
    )
    nodes = (
        ends.filter(F.col("cidade").isNotNull())
        .distinct()
        .select(
            "cidade",
            "uf",
            key("cidade", "uf").alias("key"),
            F.concat(F.col("cidade"), F.lit("/"), F.coalesce(F.col("uf"), F.lit(""))).alias("display"),
        )
    )
    edges = leg.filter(F.col("origem_cidade").isNotNull() & F.col("destino_cidade").isNotNull()).select(
        key("origem_cidade", "origem_uf").alias("src"), key("destino_cidade", "destino_uf").alias("dst")
    )
    components = connected_components(nodes.select("key", "display"), edges)
    sizes = components.groupBy("component_key").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return (
        nodes.join(components, "key")
        .join(sizes, "component_key")
        .select("cidade", "uf", "component", "size")
    )


def payment_coverage_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Declared trip spend against accepted payments, per trip agency.

    declared sums the accepted trips' total value; paid sums their accepted payments
    (aggregated per trip first, never joined row to row); coverage = paid / declared.
    """
    trips = _trips(spark, folder)
    paid = payments(spark, folder, trips=trips).groupBy("id_viagem").agg(F.sum("valor").alias("paid"))
    per_trip = trips.select("id_viagem", AGENCY, "valor_total").join(paid, "id_viagem", "left")
    out = per_trip.groupBy(AGENCY).agg(
        _count().alias("trips"),
        F.sum("valor_total").alias("declared"),
        F.sum("paid").cast("decimal(22,2)").alias("paid"),
    )
    return out.withColumn(
        "coverage",
        F.when(F.col("declared") != 0, F.col("paid").cast("double") / F.col("declared").cast("double")),
    )


def repeated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payments repeated with the same trip, paying unit, type and amount:
    candidates for double payment. One row per repeated combination."""
    keys = ["id_viagem", "nome_ug_pagadora", "tipo_pagamento", "valor"]
    return (
        payments(spark, folder)
        .groupBy(*keys)
        .agg(_count().alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
