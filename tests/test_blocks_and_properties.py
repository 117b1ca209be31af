"""Itinerary gaps across leg-number blocks, and properties of parsing and partitioning."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trilha.plans.children import leg_itinerary_gaps, leg_sequence_gaps, legs
from trilha.specs import RAW_TRECHO, RAW_VIAGEM


def _write_tables(spark, folder, trips, legs):
    trip_rows = []
    for tid in trips:
        row = {c: "" for c, _ in RAW_VIAGEM}
        row.update(identificador_processo_viagem=tid, nome_orgao_superior="Agência X", periodo_data_inicio="01/03/2025",
                   periodo_data_fim="10/03/2025", valor_diarias="1,00")
        trip_rows.append(tuple(row[c] for c, _ in RAW_VIAGEM))
    spark.createDataFrame(trip_rows, ", ".join(f"{c} string" for c, _ in RAW_VIAGEM)).write.parquet(f"{folder}/raw_viagem.parquet")
    spark.createDataFrame(legs, ", ".join(f"{c} string" for c, _ in RAW_TRECHO)).write.parquet(f"{folder}/raw_trecho.parquet")


def test_itinerary_gaps_across_blocks_match_brute_force(spark, tmp_path):
    rng = random.Random(11)
    cities = ["A", "B", "C", None]
    legs, expected_input = [], {}
    for tid in ("0000000000000000001", "0000000000000000002"):
        # leg numbers spread over many blocks of 1024, with whole empty blocks between them
        numbers = sorted(rng.sample(range(1, 9000), 400)) + [20000, 20001, 70000]
        for n in numbers:
            o, d = rng.choice(cities), rng.choice(cities)
            row = {c: "" for c, _ in RAW_TRECHO}
            row.update(identificador_processo_viagem=tid, sequencia_trecho=str(n), origem_cidade=o or "",
                       destino_cidade=d or "", origem_uf="UF", destino_uf="UF")
            legs.append(tuple(row[c] for c, _ in RAW_TRECHO))
            expected_input.setdefault(tid, []).append((n, o, d))
    folder = str(tmp_path / "tables")
    _write_tables(spark, folder, ["0000000000000000001", "0000000000000000002"], legs)
    expected = set()
    for tid, seq in expected_input.items():
        seq.sort()
        for (n, _, d), (m, o2, _) in zip(seq, seq[1:]):
            if d != o2:
                expected.add((tid, n, m))
    got = {(r.id_viagem, r.sequencia_trecho, r.next_sequencia) for r in leg_itinerary_gaps(spark, folder).collect()}
    assert got == expected and len(expected) > 100


def test_legs_of_a_long_mission_are_spread_over_tasks(spark, tmp_path):
    tid, folder = "0000000000000000001", str(tmp_path / "tables")
    row = {c: "" for c, _ in RAW_TRECHO} | {"identificador_processo_viagem": tid}
    _write_tables(spark, folder, [tid], [tuple((row | {"sequencia_trecho": str(n)}).values()) for n in range(1, 20001)])
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        per_task = [r["count"] for r in legs(spark, folder, carry=("data_inicio",)).groupBy(F.spark_partition_id()).count().collect()]
        gaps = leg_sequence_gaps(spark, folder).count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(per_task) == 20000 and max(per_task) < 10000
    assert gaps == 0


AMOUNT = re.compile(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?")


def _reference_amount(text: str):
    if not AMOUNT.fullmatch(text):
        return None
    try:
        value = Decimal(text.replace(".", "").replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) <= Decimal("99999999.99") else None


amount_text = st.one_of(
    st.from_regex(r"\A-?[0-9]{1,12}(,[0-9]{1,5})?\Z"),
    st.from_regex(r"\A-?[0-9]{1,3}(\.[0-9]{3}){1,3}(,[0-9]{1,4})?\Z"),
    st.text(alphabet="0123456789.,-e ", min_size=1, max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_parsing_matches_decimal_reference(spark, texts):
    from trilha.functions.text import parse_decimal

    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", parse_decimal("v").alias("p")).collect()
    for r in rows:
        assert r.p == _reference_amount(r.v), r.v


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from trilha.plans.reports import agency_spend_summary

    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in agency_spend_summary(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
