"""Rule operators on small hand-built tables, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from trilha.operators.rules import (
    accepted,
    check_foreign_key,
    check_numbered_children,
    check_primary_key,
    check_unique,
    conform,
    rejected,
)
from trilha.plans.silver import accepted_trips, child_rows, trip_rows
from trilha.specs import RAW_PAGAMENTO, RAW_TRECHO, RAW_VIAGEM, SILVER_PAGAMENTO, SILVER_TRECHO


def _raw(spark, columns, rows):
    names = [c for c, _ in columns]
    padded = [tuple(list(r) + [""] * (len(names) - len(r))) for r in rows]
    return spark.createDataFrame(padded, ", ".join(f"`{n}` string" for n in names))


def _trip(id_, agency="Agência A", diarias="10,00", start="01/03/2025", end="03/03/2025", urgent="NÃO"):
    row = [""] * len(RAW_VIAGEM)
    idx = {c: i for i, (c, _) in enumerate(RAW_VIAGEM)}
    row[idx["identificador_processo_viagem"]] = id_
    row[idx["nome_orgao_superior"]] = agency
    row[idx["valor_diarias"]] = diarias
    row[idx["periodo_data_inicio"]] = start
    row[idx["periodo_data_fim"]] = end
    row[idx["viagem_urgente"]] = urgent
    return tuple(row)


def test_check_predicate_lets_null_pass_and_not_null_catches_blank(spark):
    raw = _raw(
        spark,
        RAW_VIAGEM,
        [
            _trip("1", diarias="-0,01"),
            _trip("2", diarias="0,00"),
            _trip("3", diarias=""),
            _trip("4", agency="  "),
            _trip("5", urgent="URGENT"),
            _trip("6", urgent="NÃO  "),
            _trip("7", start="31/02/2025"),
        ],
    )
    rows = {r["_raw_id"]: r["violations"] for r in trip_rows(raw).collect()}
    assert rows["1"] == ["nonnegative:valor_diarias"]
    assert rows["2"] == [] and rows["3"] == []
    assert rows["4"] == ["not_null:nome_orgao_superior"]
    assert rows["5"] == ["length:viagem_urgente"]
    assert rows["6"] == []
    assert rows["7"] == ["parse:data_inicio"]


def test_primary_key_rejects_every_copy_and_blank_ids(spark):
    raw = _raw(spark, RAW_VIAGEM, [_trip("10"), _trip("10"), _trip(" 10 "), _trip("11"), _trip(""), _trip("0010")])
    rows = trip_rows(raw)
    got = sorted((r["_raw_id"], tuple(r["violations"])) for r in rows.collect())
    assert got == [
        ("", ("not_null:id_viagem",)),
        (" 10 ", ("primary_key:id_viagem",)),
        ("0010", ()),
        ("10", ("primary_key:id_viagem",)),
        ("10", ("primary_key:id_viagem",)),
        ("11", ()),
    ]
    assert accepted(rows).count() + rejected(rows).count() == raw.count()


def test_unique_ignores_null_parts(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", None), ("a", None), (None, 1), (None, 1), ("b", 1)],
        "id string, seq int",
    ).withColumn("violations", F.array().cast("array<string>"))
    out = check_unique(df, ["id", "seq"], "unique:id,seq").collect()
    flagged = sorted((r.id, r.seq) for r in out if r.violations)
    assert flagged == [("a", 1), ("a", 1)]


def test_foreign_key_orphans_include_children_of_rejected_trips(spark):
    trips = _raw(spark, RAW_VIAGEM, [_trip("1"), _trip("2", diarias="-5,00"), _trip("3")])
    payments = _raw(
        spark,
        RAW_PAGAMENTO,
        [("1", "", "", "", "", "", "", "", "Diárias", "1,00"), ("2", "", "", "", "", "", "", "", "Diárias", "1,00"),
         ("9", "", "", "", "", "", "", "", "Diárias", "1,00"), ("", "", "", "", "", "", "", "", "Diárias", "1,00")],
    )
    rows = child_rows(payments, SILVER_PAGAMENTO, accepted_trips(trips)).collect()
    by_id = {r["_raw_id"]: r["violations"] for r in rows}
    assert by_id["1"] == []
    assert by_id["2"] == ["foreign_key:id_viagem"]
    assert by_id["9"] == ["foreign_key:id_viagem"]
    assert by_id[""] == ["not_null:id_viagem"]


def test_leg_numbers_collide_across_orphans_and_parse_forms(spark):
    trips = _raw(spark, RAW_VIAGEM, [_trip("1")])
    legs = _raw(
        spark,
        RAW_TRECHO,
        [("1", "", "01"), ("1", "", "1"), ("1", "", "2"), ("1", "", ""), ("1", "", ""), ("7", "", "3"), ("7", "", "3"), ("1", "", "1º")],
    )
    rows = child_rows(legs, SILVER_TRECHO, accepted_trips(trips)).collect()
    got = sorted((r["_raw_id"], r["sequencia_trecho"] if r["sequencia_trecho"] is not None else -1, tuple(r["violations"])) for r in rows)
    assert got == [
        ("1", -1, ()),
        ("1", -1, ()),
        ("1", -1, ("parse:sequencia_trecho",)),
        ("1", 1, ("unique:id_viagem,sequencia_trecho",)),
        ("1", 1, ("unique:id_viagem,sequencia_trecho",)),
        ("1", 2, ()),
        ("7", 3, ("foreign_key:id_viagem", "unique:id_viagem,sequencia_trecho")),
        ("7", 3, ("foreign_key:id_viagem", "unique:id_viagem,sequencia_trecho")),
    ]


def test_conform_keeps_requested_columns(spark):
    raw = _raw(spark, RAW_VIAGEM, [_trip("1")]).withColumn("extra", F.lit("x"))
    out = conform(raw, trip_spec(), keep=["extra"])
    assert out.columns[0] == "extra" and out.columns[-1] == "violations"


def trip_spec():
    from trilha.specs import SILVER_VIAGEM

    return SILVER_VIAGEM


def test_primary_key_helper_counts_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string").withColumn("violations", F.array().cast("array<string>"))
    out = check_primary_key(df, "k")
    assert sorted(len(r.violations) for r in out.collect()) == [0, 1, 1]
    parents = spark.createDataFrame([("a", "x")], "k string, name string")
    fk = check_foreign_key(df, "k", parents, carry=("name",)).collect()
    assert sorted((r.k, r.name, tuple(r.violations)) for r in fk) == [
        ("a", "x", ()),
        ("a", "x", ()),
        ("b", None, ("foreign_key:k",)),
    ]


def test_numbered_children_are_shuffled_once(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("a", 1025), ("a", None), ("a", None), ("x", 3), ("x", 3), ("x", 4), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "id string, seq int").withColumn("violations", F.array().cast("array<string>")).withColumn("text", F.lit("t"))
    block = F.coalesce(F.shiftright("seq", 10), F.lit(-1))
    parents = spark.createDataFrame([("a", "n"), ("b", "m")], "id string, name string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        out = check_numbered_children(df, "id", "seq", block, parents, ("name",))
        found = sorted((r.id or "", r.seq or 0, r.name or "", tuple(r.violations)) for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    unique, orphan = "unique:id,seq", "foreign_key:id"
    assert found == sorted(
        [("a", 1, "n", (unique,))] * 2 + [("a", 2, "n", ()), ("a", 1025, "n", ())] + [("a", 0, "n", ())] * 2
        + [("x", 3, "", (orphan, unique))] * 2 + [("x", 4, "", (orphan,))] + [("", 1, "", ())] * 2
    )
    assert plan.count("SortMergeJoin") == 2  # blocks with their parents, and rows with their blocks
