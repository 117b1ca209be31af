"""Cities and travellers under one name, and journeys that were paid for but not travelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions.names import comparable
from trilha.functions.text import clean_text, equals_ignore_case
from trilha.operators.rules import accepted
from trilha.plans.children import legs
from trilha.plans.silver import accepted_trips, child_rows, trip_rows
from trilha.session import fresh_dir
from trilha.sinks.snapshot import publish, read_published
from trilha.sinks.staging import staged
from trilha.sources.raw import read_raw
from trilha.specs import CONFIDENTIAL_NAME, SILVER_PASSAGEM

# --- cities -----------------------------------------------------------------------------

ENDS = ("origem", "destino")


def city_spellings(leg_rows: DataFrame) -> DataFrame:
    """Each spelling of a city at either end of a leg: its uses, and the city's most used spelling.

    Spellings name one city when their state is equal and they differ only in case, accents and
    white space. Of equally used ones, the smallest counts.
    """
    ends = F.array(*[F.struct(F.col(f"{end}_cidade").alias("cidade"), F.col(f"{end}_uf").alias("uf")) for end in ENDS])
    uses = leg_rows.select(F.inline(ends)).filter("cidade IS NOT NULL").groupBy("cidade", "uf").agg(F.count(F.lit(1)).alias("uses"))
    one_city = Window.partitionBy("key_", "uf").orderBy(F.desc("uses"), "cidade")  # one row per spelling
    return uses.withColumn("key_", comparable("cidade")).withColumn("city_name", F.first("cidade").over(one_city)).drop("key_")


def with_city_names(leg_rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Legs with the cities at both ends under their city_name."""
    for end in ENDS:
        names = spellings.select(F.col("cidade").alias("cidade_"), F.col("uf").alias("uf_"), "city_name")
        same = (F.col(f"{end}_cidade") == F.col("cidade_")) & F.col(f"{end}_uf").eqNullSafe(F.col("uf_"))
        leg_rows = leg_rows.join(names, same, "left").withColumn(f"{end}_cidade", F.col("city_name")).drop("cidade_", "uf_", "city_name")
    return leg_rows


def conform_city_names(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the accepted legs with one name per city, and the spellings; returns the spellings."""
    root = root or fresh_dir(spark, "city_names")
    leg_rows = staged(legs(spark, folder), "accepted-legs")
    spellings = staged(city_spellings(leg_rows), "city-spellings")
    run = publish(spark, root, {"silver_trecho": with_city_names(leg_rows, spellings), "city_spellings": spellings})
    return read_published(spark, root, "city_spellings", run)


# --- tickets and legs -------------------------------------------------------------------

JOURNEY = ("cidade_origem", "uf_origem", "cidade_destino", "uf_destino")
RETURN_COLUMNS = ("cidade_origem_volta", "uf_origem_volta", "cidade_destino_volta", "uf_destino_volta")


def _journey(columns: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, JOURNEY)])


def unmatched_journeys(ticket_rows: DataFrame, leg_rows: DataFrame) -> DataFrame:
    """Journeys of a trip that tickets pay for more often than legs make them.

    ticket_rows has the outbound journey and RETURN_COLUMNS; a ticket with a return destination pays
    for both journeys, each at its full price. Payments and legs are counted in one aggregate.
    """
    out = _journey(("cidade_origem_ida", "uf_origem_ida", "cidade_destino_ida", "uf_destino_ida"))
    back = F.when(F.col("cidade_destino_volta").isNotNull(), _journey(RETURN_COLUMNS))
    price = F.coalesce("valor_passagem", F.lit(0)) + F.coalesce("taxa_servico", F.lit(0))
    paid = ticket_rows.select("id_viagem", "meio_transporte", price.alias("price"), F.inline(F.array_compact(F.array(out, back)))).withColumn("paid", F.lit(1))
    made = leg_rows.select("id_viagem", "meio_transporte", _journey(("origem_cidade", "origem_uf", "destino_cidade", "destino_uf")).alias("j"))
    moves = paid.unionByName(made.select("id_viagem", "meio_transporte", "j.*"), allowMissingColumns=True)
    moves = moves.filter("cidade_origem IS NOT NULL AND cidade_destino IS NOT NULL")
    named = moves.withColumns({c: comparable(c) for c in ("cidade_origem", "cidade_destino")})
    return (
        named.groupBy("id_viagem", "meio_transporte", *JOURNEY)
        .agg(F.count("paid").alias("paid"), F.count_if(F.col("paid").isNull()).alias("travelled"), F.sum("price").cast("decimal(21,2)").alias("ticketed"))
        .filter("paid > travelled")
    )


def reconcile_tickets_with_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys that accepted tickets pay for more often than accepted legs make them."""
    trips = accepted_trips(read_raw(spark, folder, "raw_viagem"))
    ticket_rows = accepted(child_rows(read_raw(spark, folder, "raw_passagem"), SILVER_PASSAGEM, trips, keep=RETURN_COLUMNS))
    cleaned = ticket_rows.withColumns({c: clean_text(c) for c in RETURN_COLUMNS})
    return unmatched_journeys(cleaned, legs(spark, folder))


# --- travellers -------------------------------------------------------------------------


def travellers_of(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Travellers, and the trips with the traveller each belongs to.

    Trips (id_viagem, nome_viajante, cpf_viajante) have one traveller when their masked tax id is equal and
    their names differ only in case, accents and white space. A traveller has the spelling on most
    of their trips, the smallest of several.
    """
    spelt = trips.groupBy("cpf_viajante", "nome_viajante").agg(F.count(F.lit(1)).alias("uses")).withColumn("name_", comparable("nome_viajante"))
    spelt = staged(spelt, "traveller-spellings")
    people = spelt.groupBy("cpf_viajante", "name_").agg(
        F.min(F.struct(-F.col("uses"), "nome_viajante"))["nome_viajante"].alias("nome_viajante"),
        F.array_sort(F.collect_list("nome_viajante")).alias("spellings"), F.sum("uses").alias("trips"),
    )
    people = staged(people, "travellers")
    shared = people.groupBy("name_").agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    travellers = people.join(shared, "name_").select("nome_viajante", "cpf_viajante", "spellings", "trips", "namesakes")
    known = people.select(F.col("cpf_viajante").alias("cpf_"), F.col("nome_viajante").alias("traveller"), F.explode("spellings").alias("spelling_"))
    same = (F.col("nome_viajante") == F.col("spelling_")) & F.col("cpf_viajante").eqNullSafe(F.col("cpf_"))
    return travellers, trips.join(known, same).drop("cpf_", "spelling_")


def resolve_travellers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the named travellers and their accepted trips; returns the travellers."""
    root = root or fresh_dir(spark, "travellers")
    trips = accepted(trip_rows(read_raw(spark, folder, "raw_viagem"), keep=("cpf_viajante",)))
    named = trips.filter(F.col("nome_viajante").isNotNull() & ~equals_ignore_case("nome_viajante", CONFIDENTIAL_NAME))
    named = staged(named.select("id_viagem", "nome_viajante", clean_text("cpf_viajante").alias("cpf_viajante")), "named-trips")
    travellers, their_trips = travellers_of(named)
    run = publish(spark, root, {"travellers": travellers, "trips_of_travellers": their_trips})
    return read_published(spark, root, "travellers", run)
