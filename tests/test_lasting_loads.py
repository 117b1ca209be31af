"""Loads under a lasting root, and the history of trips, on small archives made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from archive_builder import ARCHIVE_SCHEMA, archive_row, csv_bytes, good_members, good_rows, make_zip
from trilha.plans import history, ingest, lasting, load
from trilha.sinks.snapshot import read_published
from trilha.sinks.tables import append_once, appended_rows
from trilha.specs import RAW_BY_NAME, RAW_TABLES

TRIPS, LEGS = RAW_BY_NAME["raw_viagem"], RAW_BY_NAME["raw_trecho"]


def raw_row(table, **given) -> list[str]:
    return [given.get(c, "") for c in table.column_names]


def trip(number: str, agency: str = "A", value: str = "10,00", **more) -> list[str]:
    return raw_row(TRIPS, identificador_processo_viagem=number, nome_orgao_superior=agency, valor_diarias=value, **more)


def leg(number: str, sequence: int, city: str = "X") -> list[str]:
    return raw_row(LEGS, identificador_processo_viagem=number, sequencia_trecho=str(sequence), destino_cidade=city)


def delivery(name: str, day: int, trips: list | None = None, legs: list | None = None):
    members = good_members(1, prefix="8")
    if trips is not None:
        members[TRIPS.file_name] = csv_bytes(TRIPS, trips)
    if legs is not None:
        members[LEGS.file_name] = csv_bytes(LEGS, legs)
    return archive_row(f"/in/{name}.zip", make_zip(members), day)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write(rows, name="tables") -> str:
        spark.createDataFrame(rows, ARCHIVE_SCHEMA).repartition(3).write.parquet(str(tmp_path / name / "delivery_archives.parquet"))
        return str(tmp_path / name)

    return write


def as_set(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(map(str, rows))) == len(rows)
    return {tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows}


def test_row_origins_count_records_not_lines(spark, folder_of, tmp_path):
    lines = [trip("1", motivo="two\r\nlines"), trip("2"), trip("2")]
    data = csv_bytes(TRIPS, lines[:1]) + b"\r\n\r\n" + csv_bytes(TRIPS, lines[1:]).split(b"\r\n", 1)[1]
    rows = [archive_row("/in/a.zip", make_zip({**good_members(2), TRIPS.file_name: data})), archive_row("/in/bad.zip", b"none")]
    root = str(tmp_path / "root")
    found = lasting.archive_row_lineage(spark, folder_of(rows), root)
    trips = {r.record_number: r.fields for r in found.filter("raw_table = 'raw_viagem'").collect()}
    assert trips == {1: lines[0], 2: lines[1], 3: lines[2]}
    assert found.count() == 3 + 2 * 3
    stored = read_published(spark, root, "raw_trecho")
    assert stored.columns == ["path", "record_number", *LEGS.header] and stored.count() == 2


def test_replayed_loads_keep_the_last_valid_archive(spark, folder_of, tmp_path):
    rows = [
        archive_row("/in/0.zip", b"none", 1), delivery("b", 2, [trip("1"), trip("2")]), delivery("a", 2, [trip("3")]),
        archive_row("/in/c.zip", b"none", 3), delivery("d", 9, [trip("4"), trip("4"), trip("5")]), archive_row("/in/e.zip", b"none", 12),
    ]
    folder, root = folder_of(rows), str(tmp_path / "root")
    expected = [("0", False, 0), ("a", True, 1), ("b", True, 2), ("c", False, 2), ("d", True, 3), ("e", False, 3)]
    for _ in range(2):
        log = lasting.replay_raw_loads(spark, folder, root)
        assert log.count() == 24
        trips = log.filter("raw_table = 'raw_viagem'").orderBy("path").collect()
        assert [(r.path[4], r.replaced, r.rows_after) for r in trips] == expected
        assert sorted(r[0] for r in load.read_raw_snapshot(spark, root, "raw_viagem").collect()) == ["4", "4", "5"]
    only_bad = folder_of(rows[:1], "bad")
    assert {r.rows_after for r in lasting.replay_raw_loads(spark, only_bad, str(tmp_path / "none")).collect()} == {0}


def test_each_content_is_appended_once(spark, folder_of, tmp_path):
    first = [delivery("b", 1, [trip("1"), trip("1")]), delivery("c", 3, [trip("2")]), archive_row("/in/bad.zip", b"none")]
    copy = ("/in/copy.zip", dt.datetime(2025, 2, 5), *first[0][2:])
    late = delivery("d", 7, [trip("3")])
    root = str(tmp_path / "root")

    def load_all(rows, name):
        log = lasting.append_deliveries_once(spark, folder_of(rows, name), root).filter("raw_table = 'raw_viagem'")
        stored = sorted(r[0] for r in lasting.appended_raw_table(spark, root, "raw_viagem").collect())
        return {r.path[4:-4]: (r.outcome, r.rows_added) for r in log.collect()}, stored

    whole = {"b": ("appended", 2), "c": ("appended", 1), "bad": ("rejected", 0), "copy": ("repeated", 0)}
    assert load_all([*first, copy], "one") == (whole, ["1", "1", "2"])
    assert load_all([*first, copy], "again") == (whole, ["1", "1", "2"])
    assert load_all([copy, late], "more") == ({"copy": ("repeated", 0), "d": ("appended", 1)}, ["1", "1", "2", "3"])


def test_an_interrupted_append_leaves_no_rows(spark, tmp_path):
    root = str(tmp_path / "root")
    good, broken = spark.range(3), spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("injected"))).otherwise(F.col("id")).alias("id"))
    append_once(spark, root, {"a": good, "b": good}, "first")
    with pytest.raises(Exception, match="injected"):
        append_once(spark, root, {"a": good, "b": broken}, "second")
    assert appended_rows(spark, root, "a").count() == appended_rows(spark, root, "b").count() == 3
    for _ in range(2):
        append_once(spark, root, {"a": good, "b": good}, "second")
    assert appended_rows(spark, root, "a").count() == appended_rows(spark, root, "b").count() == 6


def test_refresh_keeps_children_of_a_trip_sent_again_without_them(spark, folder_of, tmp_path):
    rows = [
        delivery("a", 1, [trip("1"), trip("2")], [leg("1", 1), leg("1", 2), leg("2", 1)]),
        delivery("b", 2, [trip("1", value="20,00"), trip("1", value="20,00"), trip("", "C"), trip("", "C")], [leg("2", 1, "Y"), leg("9", 1)]),
        archive_row("/in/bad.zip", b"none", 3),
    ]
    root = str(tmp_path / "root")
    # three invented rows of each other file name no trip; trips: 1, 2 and two without an id; legs: 1/1, 1/2, 2/1 and one orphan
    expected = {("silver_viagem", 4, 2, 2), ("silver_trecho", 4, 3, 1), ("silver_pagamento", 1, 0, 1), ("silver_passagem", 1, 0, 1)}
    assert as_set(lasting.refresh_silver_from_deliveries(spark, folder_of(rows), root)) == expected
    assert as_set(lasting.refresh_silver_from_deliveries(spark, folder_of(rows, "again"), root)) == expected
    trips = {r.id_viagem: r.valor_total for r in read_published(spark, root, "silver_viagem").collect()}
    assert trips == {"1": Decimal("20.00"), "2": Decimal("10.00")}
    legs = {(r.id_viagem, r.sequencia_trecho, r.destino_cidade) for r in read_published(spark, root, "silver_trecho").collect()}
    assert legs == {("1", 1, "X"), ("1", 2, "X"), ("2", 1, "Y")}
    # the same archives in two refreshes, the newest first
    parts = str(tmp_path / "parts")
    lasting.refresh_silver_from_deliveries(spark, folder_of(rows[1:], "late"), parts)
    assert as_set(lasting.refresh_silver_from_deliveries(spark, folder_of(rows[:1], "early"), parts)) == expected


def test_versions_begin_where_a_trip_changed(spark, folder_of):
    a, b = trip("1", value="10,00"), trip("1", value="30,00")
    rows = [
        delivery("1", 1, [a, a, trip("2")]), delivery("2", 2, [a]), delivery("3", 3, [b, trip("2", "B")]), delivery("4", 4, [a]), delivery("5", 4, [a, b, trip(" ")]),
    ]
    found = history.trip_version_history(spark, folder_of(rows)).filter("id_viagem = '1'").collect()
    day = [None, *(dt.datetime(2025, 2, d, 12) for d in range(1, 5))]
    expected = [(1, "1", day[1], day[3], "10,00"), (2, "3", day[3], day[4], "30,00"), (3, "4", day[4], day[4], "10,00"), (4, "5", day[4], None, "10,00"), (4, "5", day[4], None, "30,00")]
    assert sorted((r.version, r.path[4], r.valid_from, r.valid_to, r.valor_diarias) for r in found) == sorted(expected, key=lambda r: (r[0], r[4]))


def test_history_ends_with_the_merged_trips(spark, data_dir):
    current = history.trip_version_history(spark, f"{data_dir}/sf0.001").filter("valid_to IS NULL").select("id_viagem", *TRIPS.column_names)
    merged = ingest.merge_deliveries_latest_wins(spark, f"{data_dir}/sf0.001").select("id_viagem", *TRIPS.column_names)
    assert merged.count() == current.count() > 0 and current.exceptAll(merged).isEmpty()


def test_restated_spending(spark, folder_of):
    rows = [
        delivery("1", 1, [trip("1", value="10,00"), trip("2", value="5,00"), trip("3", "B", "1,00")]),
        delivery("2", 3, [trip("1", value="12,00"), trip("4", value="")]),
        delivery("3", 4, [trip("3", "A", "1,00"), trip("2", value="7,00")]),
        delivery("4", 4, [trip("2", value="5,00")]),
        delivery("5", 6, [trip("2"), trip("2", "Z")]),
    ]
    found = history.agency_spend_restatements(spark, folder_of(rows)).filter("nome_orgao_superior IN ('A', 'B', 'Z')").collect()
    assert sorted((r[0], r.as_of.day, r.trips, float(r.total_value), float(r.restated_value)) for r in found) == [
        ("A", 1, 2, 15.0, 0.0), ("A", 3, 3, 17.0, 2.0), ("A", 4, 4, 18.0, 1.0), ("A", 6, 3, 13.0, -5.0), ("B", 1, 1, 1.0, 0.0), ("B", 4, 0, 0.0, -1.0),
    ]
