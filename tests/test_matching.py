"""One name per city and traveller, journeys against legs, trip costs and recovered records, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from archive_builder import ARCHIVE_SCHEMA, archive_row, csv_bytes, good_members, good_rows, header_line, make_zip
from trilha.functions.names import comparable_name
from trilha.plans import lasting, matching
from trilha.plans.trip_cost import expected_costs
from trilha.sinks.snapshot import read_published
from trilha.specs import RAW_BY_NAME


@pytest.mark.parametrize("name, plain", [
    ("SÃO  Paulo", "sao paulo"), ("São Paulo\xa0", "sao paulo"), (" a　 b\t", "a b"), ("São", "sao"), ("\xa0", ""), ("İ", "i"), ("Ø", "ø"), ("a\x1fb", "a\x1fb"),
])
def test_comparable_names(name, plain):
    assert comparable_name(name) == plain


LEGS = "id_viagem string, meio_transporte string, origem_cidade string, origem_uf string, destino_cidade string, destino_uf string"


def test_each_city_has_its_most_used_spelling(spark):
    rows = [("1", "x", *ends) for ends in [
        ("Belém", "PA", "BELEM", "PA"), ("BELEM", "PA", "Belém", "PA"), ("belem", "PA", "Belém", "PB"), (None, "PA", "Belém\xa0", None), ("belém", None, None, None),
    ]]
    legs = spark.createDataFrame(rows, LEGS)
    spellings = matching.city_spellings(legs)
    assert {tuple(r) for r in spellings.collect()} == {
        ("Belém", "PA", 2, "BELEM"), ("BELEM", "PA", 2, "BELEM"), ("belem", "PA", 1, "BELEM"), ("Belém", "PB", 1, "Belém"),
        ("Belém\xa0", None, 1, "Belém\xa0"), ("belém", None, 1, "Belém\xa0"),
    }
    renamed = matching.with_city_names(legs, spellings).collect()
    assert Counter(r.origem_cidade for r in renamed) == {"BELEM": 3, None: 1, "Belém\xa0": 1}
    assert matching.city_spellings(legs.limit(0)).count() == 0


def test_journeys_paid_more_often_than_travelled(spark):
    schema = (
        "id_viagem string, meio_transporte string, cidade_origem_ida string, uf_origem_ida string, cidade_destino_ida string, uf_destino_ida string, "
        "cidade_origem_volta string, uf_origem_volta string, cidade_destino_volta string, uf_destino_volta string, valor_passagem decimal(10,2), taxa_servico decimal(10,2)"
    )
    there, back, one_way = ("Natal", "RN", "Belém", "PA"), ("BELEM", "PA", "natal", "RN"), (None, None, None, None)
    tickets = spark.createDataFrame([
        ("1", "air", *there, *back, Decimal(100), Decimal(5)), ("1", "air", *there, *one_way, Decimal(50), None), ("2", None, *there, *one_way, None, None),
        ("3", "air", None, "RN", "Belém", "PA", *back, Decimal(9), None),
    ], schema)
    legs = spark.createDataFrame([("1", "air", *back), ("1", "bus", *there), ("1", "air", "NATAL", "RN", "Belem ", "PA"), ("3", "air", *back)], LEGS)
    assert {tuple(r) for r in matching.unmatched_journeys(tickets, legs).collect()} == {
        ("1", "air", "natal", "RN", "belem", "PA", 2, 1, Decimal("155.00")), ("2", None, "natal", "RN", "belem", "PA", 1, 0, Decimal("0.00")),
    }


def test_travellers_keep_namesakes_apart(spark):
    rows = [("1", "ANA SÁ", "x"), ("2", "Ana Sá", "x"), ("3", "Ana  Sá", "x"), ("4", "Ana Sá", "y"), ("5", "Ana Sa", None), ("6", "ana sa", None), ("7", "Bia", None)]
    people, trips = matching.travellers_of(spark.createDataFrame(rows, "id_viagem string, nome_viajante string, cpf_viajante string"))
    assert {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in people.collect()} == {
        ("ANA SÁ", "x", ("ANA SÁ", "Ana  Sá", "Ana Sá"), 3, 2), ("Ana Sá", "y", ("Ana Sá",), 1, 2), ("Ana Sa", None, ("Ana Sa", "ana sa"), 2, 2), ("Bia", None, ("Bia",), 1, 0),
    }
    assert {r.id_viagem: (r.traveller, r.cpf_viajante) for r in trips.collect()} == {
        "1": ("ANA SÁ", "x"), "2": ("ANA SÁ", "x"), "3": ("ANA SÁ", "x"), "4": ("Ana Sá", "y"), "5": ("Ana Sa", None), "6": ("Ana Sa", None), "7": ("Bia", None),
    }


COSTS = "id_viagem string, valor_total decimal(12,2), duracao_dias int, tickets bigint, legs bigint"


def test_expected_costs_are_least_squares(spark):
    chosen = random.Random(4)
    rows = [(str(i), Decimal(chosen.randrange(100, 999999)) / 100, chosen.randrange(1, 40), chosen.randrange(4), chosen.randrange(9)) for i in range(300)]
    inputs = np.array([[1, math.log(d), math.log(1 + t), math.log(1 + n)] for _, _, d, t, n in rows])
    costs = np.log([float(v) for _, v, *_ in rows])
    expected = np.exp(inputs @ np.linalg.lstsq(inputs, costs, rcond=None)[0])
    found = {r.id_viagem: r for r in expected_costs(spark.createDataFrame(rows, COSTS).repartition(5)).collect()}
    assert np.allclose([found[str(i)].expected_value for i in range(300)], expected)
    assert abs(np.mean([math.log(r.ratio) for r in found.values()])) < 1e-9


@pytest.mark.parametrize("rows, expected", [([], []), ([("1", 8, 1, 0, 0)], [8]), ([("1", 2, 3, 1, 1), ("2", 8, 3, 1, 1)], [4, 4]), ([("1", 2, 1, 0, 2), ("2", 8, 4, 3, 2)], [2, 8])])
def test_expected_costs_of_inputs_that_vary_together(spark, rows, expected):
    trips = spark.createDataFrame([(i, Decimal(v), *rest) for i, v, *rest in rows], COSTS)
    assert np.allclose([r.expected_value for r in expected_costs(trips).orderBy("id_viagem").collect()], expected)


def test_sound_records_of_rejected_archives_are_recovered(spark, tmp_path):
    trips, legs, paid = (RAW_BY_NAME[n] for n in ("raw_viagem", "raw_trecho", "raw_pagamento"))
    own = good_rows(trips, 4)
    bad_byte = csv_bytes(trips, own[:2]).replace(b"v0_3", b"v\x81_3")
    members = {
        trips.file_name: bad_byte + csv_bytes(trips, [own[2] + ["more"]]).split(b"\r\n", 1)[1] + b'"open;x',
        legs.file_name: csv_bytes(legs, good_rows(legs, 3), header=header_line(legs).upper().replace('VIAGEM "', 'VIAGEM"')),
        paid.file_name: csv_bytes(paid, good_rows(paid, 2), header=header_line(paid).replace("Valor", "Valores")),
        "2025_Passagem.csv": b"",
    }
    header_only = {**good_members(), legs.file_name: (header_line(legs) + "\r\n").encode("cp1252")}
    rows = [
        archive_row("a", make_zip(members)), archive_row("b", make_zip(header_only)), archive_row("good", make_zip(good_members())),
        archive_row("none", b"x"), archive_row("unsafe", make_zip({**members, "../x": b""})),
    ]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "delivery_archives.parquet"))
    root = str(tmp_path / "root")
    found = lasting.recover_rejected_deliveries(spark, str(tmp_path), root)
    assert {tuple(r) for r in found.collect()} == {
        ("a", trips.file_name, 1, 3), ("a", legs.file_name, 3, 0), ("a", paid.file_name, 0, 2),
        ("b", trips.file_name, 2, 0), ("b", legs.file_name, 0, 0), ("b", paid.file_name, 2, 0), ("b", "2025_Passagem.csv", 2, 0),
    }
    faults = {(r.file_name, r.record_number): r.faults for r in read_published(spark, root, "quarantine").collect()}
    assert faults[trips.file_name, 1] == ["undefined_bytes"] and faults[trips.file_name, 3] == ["field_count"]
    assert faults[trips.file_name, 4] == ["field_count", "open_quote"] and faults[paid.file_name, 1] == ["bad_header"]
    assert read_published(spark, root, "raw_trecho").columns == legs.header
