"""Appending rows by name with counts from the write itself."""

from __future__ import annotations

from trilha.sinks.tables import append_table


def test_append_creates_then_appends_and_counts(spark, tmp_path):
    target = str(tmp_path / "raw_trecho")
    first = spark.createDataFrame([("1", "a"), ("1", "a")], "`Identificador do processo de viagem ` string, `Missao?` string")
    assert append_table(first, target) == 2
    # same columns in another order are matched by name
    second = spark.createDataFrame([("b", "2")], "`Missao?` string, `Identificador do processo de viagem ` string")
    assert append_table(second, target, by_name_columns=first.columns) == 1
    empty = spark.createDataFrame([], first.schema)
    assert append_table(empty, target) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [("1", "a"), ("1", "a"), ("2", "b")]
