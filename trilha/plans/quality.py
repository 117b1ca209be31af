"""Quality reports over the raw text tables, before any typing.

Wide per-column statistics are computed by unpivoting a table into (column, value)
pairs and aggregating once over them, instead of one distinct-count per column (which
Spark would expand into a copy of every row per column). Hot values combine on the map
side, so a value held by a third of all rows costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.functions.text import STRIP_CHARS, clean_text, is_blank
from trilha.operators.rules import repeated_keys
from trilha.sources.raw import read_raw
from trilha.specs import RAW_TABLES, RAW_VIAGEM


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def column_profile_of(raw: DataFrame, table: str) -> DataFrame:
    """rows, nulls, blanks, exact distinct values and longest value of every column.

    The columns of an empty table have a row too, with zeros and no longest value.
    """
    cols = raw.columns
    long = raw.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("nulls"),
        F.sum(F.when(is_blank("value"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    names = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return names.join(per_column, "column_name", "left").select(F.lit(table).alias("raw_table"), "column_name", *counts, "max_length")


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: rows, NULLs, blanks, distinct values, longest value."""
    return _union([column_profile_of(read_raw(spark, folder, t.name), t.name) for t in RAW_TABLES])


def duplicate_rows_of(raw: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows: grouping on every column (NULL equal to NULL)."""
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_groups"),
    ).select(
        F.lit(table).alias("raw_table"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "repeated_groups",
    )


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in each raw table."""
    return _union([duplicate_rows_of(read_raw(spark, folder, t.name), t.name) for t in RAW_TABLES])


def revised_trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids delivered in more than one differing version, and which columns changed.

    Versions are the distinct raw rows of an id. A column changed when its values among
    the id's rows differ, NULL counting as a value: min and max differ, or some rows have
    it and some do not. All of these are mergeable aggregates, so a hot id is combined
    on the map side. Ids held by one row are left out first, from the id column alone.
    """
    cols = [c for c, _ in RAW_VIAGEM]
    raw = read_raw(spark, folder, "raw_viagem").withColumn("id_viagem", clean_text(cols[0]))
    versions = (
        raw.join(repeated_keys(raw, ["id_viagem"]), "id_viagem", "left_semi")
        .groupBy("id_viagem", *cols)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per_id = versions.groupBy("id_viagem").agg(*aggs).filter(F.col("versions") > 1)
    changed = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in cols
    ]
    return per_id.select(
        "id_viagem",
        F.col("versions").cast("bigint").alias("versions"),
        "rows",
        F.array_sort(F.array_compact(F.array(*changed))).alias("changed_columns"),
    )


def agency_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Agency codes that appear with more than one spelling of the agency name.

    Names are made distinct per code first, so each list holds one entry per spelling.
    """
    raw = read_raw(spark, folder, "raw_viagem").select(
        clean_text("codigo_orgao_superior").alias("cod_orgao_superior"),
        clean_text("nome_orgao_superior").alias("nome"),
    ).filter(F.col("cod_orgao_superior").isNotNull() & F.col("nome").isNotNull())
    spellings = raw.groupBy("cod_orgao_superior", "nome").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("cod_orgao_superior")
        .agg(F.array_sort(F.collect_list("nome")).alias("variants"), F.sum("n").cast("bigint").alias("trips"))
        .filter(F.size("variants") > 1)
    )


def id_format_counts_of(raw: DataFrame, table: str) -> DataFrame:
    """Categories of the delivered trip id: blank, padded, short digits, other."""
    v = F.col(raw.columns[0])
    ws = "[" + STRIP_CHARS.replace("\t", "\\t").replace("\r", "\\r").replace("\n", "\\n") + "]"
    stripped = F.btrim(v, F.lit(STRIP_CHARS))
    blank = F.coalesce(stripped == F.lit(""), F.lit(False))
    padded = ~blank & v.rlike(f"^{ws}|{ws}$")
    short = ~blank & ~padded & stripped.rlike("^[0-9]+$") & (F.length(stripped) < 19)
    other = ~blank & ~padded & ~short & ~F.coalesce(v.rlike("^[0-9]{19}$"), F.lit(False))
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(blank).cast("bigint").alias("blank"),
        F.count_if(padded).cast("bigint").alias("padded"),
        F.count_if(short).cast("bigint").alias("short"),
        F.count_if(other).cast("bigint").alias("other"),
    ).select(F.lit(table).alias("raw_table"), "rows", "blank", "padded", "short", "other")


def trip_id_format_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids that are not nineteen plain digits, per raw table and kind of defect."""
    return _union([id_format_counts_of(read_raw(spark, folder, t.name).select(t.column_names[0]), t.name) for t in RAW_TABLES])
