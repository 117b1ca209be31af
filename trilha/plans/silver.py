"""Raw to Silver: conform, check rules, number, and split accepted from rejected rows.

Parents are evaluated first: trips get their row rules and primary key on all raw trips;
children then get their row rules, leg-number uniqueness on all typed legs, and the
foreign key against *accepted* trips, so children of a rejected trip are orphans. Only
accepted child rows are numbered.

Each build returns all typed rows with a `violations` array; `accepted` and `rejected`
split it, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.functions.text import (
    clean_text,
    derive_duration,
    derive_total,
    parse_date,
    parse_decimal,
    parse_failed,
    parse_int,
)
from trilha.operators.identity import SOURCE_FILE, SOURCE_ROW, assign_identity, has_position
from trilha.operators.rules import (
    VIOLATIONS,
    accepted,
    check_foreign_key,
    check_numbered_children,
    check_primary_key,
    check_unique,
    conform,
    rejected,
    repeated_keys,
)
from trilha.sources.raw import read_raw
from trilha.specs import (
    RAW_BY_NAME,
    SILVER_PAGAMENTO,
    SILVER_PASSAGEM,
    SILVER_TABLES,
    SILVER_TRECHO,
    SILVER_VIAGEM,
    SilverTable,
)

RAW_ID = "_raw_id"
RAW_AGENCY = "_raw_agency"

TRIP_COLUMNS = SILVER_VIAGEM.column_names + ["valor_total", "duracao_dias"]
CHILD_SPECS = (SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO)


def _prepare(raw: DataFrame, spec: SilverTable, extra: dict | None = None) -> tuple[DataFrame, list[str]]:
    first = RAW_BY_NAME[spec.raw].column_names[0]
    cols = {RAW_ID: F.col(first)}
    cols.update(extra or {})
    keep = list(cols)
    if has_position(raw):
        keep += [SOURCE_FILE, SOURCE_ROW]
    return raw.withColumns(cols), keep


def typed_trips(raw_viagem: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw trip, typed and derived, with the row rules it breaks (no table rules).

    Columns named in keep come along unchanged.
    """
    raw, keep = _prepare(raw_viagem, SILVER_VIAGEM, {RAW_AGENCY: F.col("nome_orgao_superior"), **{c: F.col(c) for c in keep}})
    return conform(raw, SILVER_VIAGEM, keep).withColumns(
        {
            "valor_total": derive_total(
                ["valor_diarias", "valor_passagens", "valor_outros_gastos"], ["valor_devolucao"]
            ),
            "duracao_dias": derive_duration("data_inicio", "data_fim"),
        }
    )


def trip_rows(raw_viagem: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw trip, typed, with the rules it breaks (row rules and primary key)."""
    return check_primary_key(typed_trips(raw_viagem, keep), "id_viagem")


def accepted_trips(raw_viagem: DataFrame) -> DataFrame:
    """The typed trip table: accepted trips only, one row per trip id."""
    return accepted(trip_rows(raw_viagem)).select(*TRIP_COLUMNS)


# Leg numbers per block of a trip's legs; no task needs more than a block of one trip at a time.
LEG_BLOCK_BITS = 10


def leg_block() -> F.Column:
    """The block of a leg within its trip; legs without a number are spread by what they say."""
    unnumbered = F.lit(-1) - F.pmod(F.hash("origem_data", "destino_data", "destino_cidade"), F.lit(1024))
    return F.coalesce(F.shiftright("sequencia_trecho", LEG_BLOCK_BITS), unnumbered)


def child_rows(
    raw_child: DataFrame, spec: SilverTable, trips: DataFrame, carry: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every raw child row, typed, with row rules, uniqueness and the trip foreign key.

    trips holds accepted trips (unique by the trip primary key); the trip columns named
    in carry are attached to each child row by the same join that checks the key, and raw
    columns named in keep come along unchanged. A long mission may own a large share of all
    legs, so legs meet their trip in blocks.
    """
    raw, keep = _prepare(raw_child, spec, {c: F.col(c) for c in keep})
    rows = conform(raw, spec, keep)
    if spec is SILVER_TRECHO:
        return check_numbered_children(rows, *spec.unique, leg_block(), trips, carry)
    if spec.unique:
        rows = check_unique(rows, list(spec.unique), "unique:" + ",".join(spec.unique))
    return check_foreign_key(rows, spec.foreign_key, trips, carry)


def numbered_child_rows(raw_child: DataFrame, spec: SilverTable, trips: DataFrame) -> DataFrame:
    """As child_rows, with the identity column where raw_child has file positions.

    Rows are numbered before they are shuffled, so that none carries the name of its file along.
    """
    if not has_position(raw_child):
        return child_rows(raw_child, spec, trips)
    numbered = assign_identity(raw_child, spec.identity, raw_child).drop(SOURCE_FILE, SOURCE_ROW)
    return child_rows(numbered, spec, trips, keep=(spec.identity,))


def number_rows(rows: DataFrame, spec: SilverTable, positioned_input: DataFrame | None) -> DataFrame:
    """Add the identity column to rows (normally the accepted ones) that have none yet."""
    if spec.identity in rows.columns:
        return rows
    if positioned_input is not None and has_position(rows):
        return assign_identity(rows, spec.identity, positioned_input)
    # Input without a file position: a per-partition counter keeps numbers distinct.
    return rows.withColumn(spec.identity, F.monotonically_increasing_id() + F.lit(1))


def accepted_children(raw_child: DataFrame, spec: SilverTable, trips: DataFrame) -> DataFrame:
    """The typed child table: accepted rows, numbered, in the table's column order."""
    rows = accepted(child_rows(raw_child, spec, trips))
    numbered = number_rows(rows, spec, raw_child if has_position(raw_child) else None)
    return numbered.select(spec.identity, *spec.column_names)


# --- queries over a folder of raw tables ------------------------------------------------


def _raw(spark: SparkSession, folder: str, table: str, positioned: bool = False) -> DataFrame:
    return read_raw(spark, folder, table, positioned=positioned)


def build_silver_viagem(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips that pass every rule, with derived total value and duration."""
    return accepted_trips(_raw(spark, folder, "raw_viagem"))


def _build_child(spark: SparkSession, folder: str, spec: SilverTable) -> DataFrame:
    trips = accepted_trips(_raw(spark, folder, "raw_viagem"))
    return accepted_children(_raw(spark, folder, spec.raw, positioned=True), spec, trips)


def build_silver_pagamento(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments of accepted trips that pass every rule, numbered."""
    return _build_child(spark, folder, SILVER_PAGAMENTO)


def build_silver_passagem(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tickets of accepted trips that pass every rule, numbered."""
    return _build_child(spark, folder, SILVER_PASSAGEM)


def build_silver_trecho(spark: SparkSession, folder: str) -> DataFrame:
    """Typed legs of accepted trips, unique per (trip, leg number), numbered."""
    return _build_child(spark, folder, SILVER_TRECHO)


def silver_rows(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All typed rows of the four Silver tables, each with its violations."""
    trips = trip_rows(_raw(spark, folder, "raw_viagem"))
    ids = accepted(trips).select("id_viagem")
    out = {SILVER_VIAGEM.name: trips}
    for spec in CHILD_SPECS:
        out[spec.name] = child_rows(_raw(spark, folder, spec.raw), spec, ids)
    return out


def silver_layer_counts(rows: dict[str, DataFrame]) -> DataFrame:
    """Input, accepted and rejected rows per Silver table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.size(VIOLATIONS) == 0).alias("accepted"),
        ).select(F.lit(name).alias("silver_table"), "input_rows", "accepted")
        for name, df in rows.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "silver_table",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.col("accepted").cast("bigint").alias("accepted"),
        (F.col("input_rows") - F.col("accepted")).cast("bigint").alias("rejected"),
    )


def build_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected counts of all four Silver tables built from one raw snapshot."""
    return silver_layer_counts(silver_rows(spark, folder))


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking each rule, per Silver table (a row counts once per rule)."""
    parts = [
        df.select(F.explode(VIOLATIONS).alias("rule")).groupBy("rule").count()
        .select(F.lit(name).alias("silver_table"), "rule", F.col("count").cast("bigint").alias("violations"))
        for name, df in silver_rows(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def rejected_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of raw trips: the delivered id and agency, and every rule broken."""
    rows = trip_rows(_raw(spark, folder, "raw_viagem"))
    return rejected(rows).select(
        F.col(RAW_ID).alias("raw_id"), F.col(RAW_AGENCY).alias("nome_orgao_superior"), VIOLATIONS
    )


def rejected_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of payments, tickets and legs, with every rule each row breaks."""
    rows = silver_rows(spark, folder)
    parts = [
        rejected(rows[spec.name]).select(
            F.lit(spec.raw).alias("child_table"), F.col(RAW_ID).alias("raw_id"), VIOLATIONS
        )
        for spec in CHILD_SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def find_orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    """Per child table: rows, rows naming no accepted trip, and rows with a blank trip id."""
    rows = silver_rows(spark, folder)
    parts = [
        rows[spec.name].agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.array_contains(VIOLATIONS, "foreign_key:id_viagem")).cast("bigint").alias("orphans"),
            F.count_if(F.col("id_viagem").isNull()).cast("bigint").alias("blank_ids"),
        ).select(F.lit(spec.raw).alias("child_table"), "rows", "orphans", "blank_ids")
        for spec in CHILD_SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def check_trip_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trip ids held by two or more raw rows, plus one row for blank ids."""
    ids = _raw(spark, folder, "raw_viagem").select(
        clean_text("identificador_processo_viagem").alias("id_viagem")
    )
    counts = ids.groupBy("id_viagem").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counts.filter(F.col("id_viagem").isNull() | (F.col("occurrences") > 1))


def check_leg_sequence_unique(spark: SparkSession, folder: str) -> DataFrame:
    """(trip, leg number) pairs held by two or more typed legs, orphans included."""
    legs = conform(_raw(spark, folder, "raw_trecho"), SILVER_TRECHO)
    return repeated_keys(legs, ["id_viagem", "sequencia_trecho"]).select(
        "id_viagem", "sequencia_trecho", F.col("occurrences").cast("bigint")
    )


def _parse_failed_expr(c) -> F.Column:
    text = clean_text(c.source)
    parsed = {"decimal": parse_decimal, "date": parse_date, "int": parse_int}[c.kind](text)
    return parse_failed(text, parsed)


def unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned raw texts that fail their date, amount or leg-number parse.

    One narrow scan per raw table reads only the parsed columns; each row becomes one
    (column, value, failed) entry per column, and only failures reach the aggregate.
    """
    parts = []
    for spec in SILVER_TABLES:
        cols = [c for c in spec.columns if c.kind != "text"]
        entries = F.array(
            *[
                F.struct(
                    F.lit(c.source).alias("column_name"),
                    clean_text(c.source).alias("value"),
                    _parse_failed_expr(c).alias("failed"),
                )
                for c in cols
            ]
        )
        failures = (
            _raw(spark, folder, spec.raw)
            .select(F.explode(entries).alias("p"))
            .filter("p.failed")
            .select("p.column_name", "p.value")
        )
        parts.append(
            failures.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .select(F.lit(spec.raw).alias("raw_table"), "column_name", "value", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)
