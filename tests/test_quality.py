"""Raw quality reports against brute-force pandas computations on the odd tables."""

from __future__ import annotations

import pandas as pd

from trilha.plans import quality, silver
from trilha.specs import RAW_TABLES, RAW_VIAGEM

STRIP = " \t\r\n"


def _raw(data_dir, table):
    return pd.read_parquet(f"{data_dir}/odd/{table}.parquet")


def _clean(v):
    if v is None:
        return None
    s = v.strip(STRIP)
    return s or None


def test_column_profile(spark, data_dir):
    got = quality.raw_column_profile(spark, f"{data_dir}/odd").toPandas().set_index(["raw_table", "column_name"])
    for t in RAW_TABLES:
        df = _raw(data_dir, t.name)
        for c in df.columns:
            s = df[c]
            nn = s.dropna()
            row = got.loc[(t.name, c)]
            assert row["rows"] == len(s)
            assert row["nulls"] == s.isna().sum()
            assert row["blanks"] == sum(1 for v in nn if v.strip(STRIP) == "")
            assert row["distinct_values"] == nn.nunique()
            expected_len = max((len(v) for v in nn), default=None)
            assert (pd.isna(row["max_length"]) and expected_len is None) or row["max_length"] == expected_len


def test_duplicate_rows(spark, data_dir):
    got = {r.raw_table: r for r in quality.raw_duplicate_rows(spark, f"{data_dir}/odd").collect()}
    for t in RAW_TABLES:
        df = _raw(data_dir, t.name)
        sizes = df.value_counts(dropna=False)
        r = got[t.name]
        assert (r.rows, r.distinct_rows, r.repeated_rows, r.repeated_groups) == (
            len(df), len(sizes), len(df) - len(sizes), int((sizes > 1).sum())
        )


def test_revised_versions(spark, data_dir):
    df = _raw(data_dir, "raw_viagem")
    df["id_viagem"] = df["identificador_processo_viagem"].map(_clean)
    df = df[df["id_viagem"].notna()]
    cols = [c for c, _ in RAW_VIAGEM]
    expected = {}
    for key, g in df.groupby("id_viagem"):
        versions = g[cols].drop_duplicates()
        if len(versions) > 1:
            changed = sorted(c for c in cols if versions[c].nunique(dropna=False) > 1)
            expected[key] = (len(versions), len(g), changed)
    got = {r.id_viagem: (r.versions, r.rows, list(r.changed_columns)) for r in quality.revised_trip_versions(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_agency_name_variants(spark, data_dir):
    df = _raw(data_dir, "raw_viagem")
    df["code"] = df["codigo_orgao_superior"].map(_clean)
    df["name"] = df["nome_orgao_superior"].map(_clean)
    df = df[df["code"].notna() & df["name"].notna()]
    expected = {}
    for code, g in df.groupby("code"):
        names = sorted(set(g["name"]))
        if len(names) > 1:
            expected[code] = (names, len(g))
    got = {r.cod_orgao_superior: (list(r.variants), r.trips) for r in quality.agency_name_variants(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def _id_category(v):
    if v is None or v.strip(STRIP) == "":
        return "blank"
    if v[0] in STRIP or v[-1] in STRIP:
        return "padded"
    if v.isascii() and v.isdigit() and len(v) < 19:
        return "short"
    if v.isascii() and v.isdigit() and len(v) == 19:
        return "ok"
    return "other"


def test_trip_id_format_anomalies(spark, data_dir):
    got = {r.raw_table: r for r in quality.trip_id_format_anomalies(spark, f"{data_dir}/odd").collect()}
    for t in RAW_TABLES:
        cats = _raw(data_dir, t.name)[t.column_names[0]].map(_id_category).value_counts()
        r = got[t.name]
        assert (r.rows, r.blank, r.padded, r.short, r.other) == (
            int(cats.sum()), int(cats.get("blank", 0)), int(cats.get("padded", 0)), int(cats.get("short", 0)), int(cats.get("other", 0))
        )


def test_rule_counts_agree_with_quarantine_and_layer(spark, data_dir):
    folder = f"{data_dir}/odd"
    rules = silver.rule_violation_counts(spark, folder).toPandas()
    trips_q = silver.rejected_trip_rows(spark, folder).toPandas()
    child_q = silver.rejected_child_rows(spark, folder).toPandas()
    exploded = pd.concat(
        [trips_q.assign(silver_table="silver_viagem")[["silver_table", "violations"]],
         child_q.assign(silver_table=child_q["child_table"].str.replace("raw_", "silver_"))[["silver_table", "violations"]]]
    ).explode("violations")
    from_quarantine = exploded.groupby(["silver_table", "violations"]).size()
    assert {(r.silver_table, r.rule): r.violations for r in rules.itertuples()} == {k: v for k, v in from_quarantine.items()}
    layer = {r.silver_table: r.rejected for r in silver.build_silver_layer(spark, folder).collect()}
    assert layer["silver_viagem"] == len(trips_q)
    for t in ("pagamento", "passagem", "trecho"):
        assert layer[f"silver_{t}"] == int((child_q["child_table"] == f"raw_{t}").sum())
    orphans = {r.child_table: r.orphans for r in silver.find_orphan_children(spark, folder).collect()}
    for t, n in orphans.items():
        mask = (child_q["child_table"] == t) & child_q["violations"].map(lambda v: "foreign_key:id_viagem" in list(v))
        assert n == int(mask.sum())


def test_unparsable_values_are_parse_failures(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = silver.unparsable_values(spark, folder).toPandas()
    rules = {(r.silver_table, r.rule): r.violations for r in silver.rule_violation_counts(spark, folder).collect()}
    parsed = {
        "raw_viagem": ("silver_viagem", {"valor_diarias": "valor_diarias", "valor_passagens": "valor_passagens", "valor_devolucao": "valor_devolucao",
                                          "valor_outros_gastos": "valor_outros_gastos", "periodo_data_inicio": "data_inicio", "periodo_data_fim": "data_fim"}),
        "raw_pagamento": ("silver_pagamento", {"valor": "valor"}),
        "raw_passagem": ("silver_passagem", {"valor_passagem": "valor_passagem", "taxa_servico": "taxa_servico", "data_emissao_compra": "data_emissao"}),
        "raw_trecho": ("silver_trecho", {"sequencia_trecho": "sequencia_trecho", "origem_data": "origem_data", "destino_data": "destino_data", "numero_diarias": "numero_diarias"}),
    }
    for raw_table, (silver_table, cols) in parsed.items():
        for raw_col, silver_col in cols.items():
            total = int(got[(got.raw_table == raw_table) & (got.column_name == raw_col)]["occurrences"].sum())
            assert total == rules.get((silver_table, f"parse:{silver_col}"), 0)
    assert got["value"].map(lambda v: v == v.strip(STRIP) and v != "").all()


def test_profile_of_an_empty_table_names_every_column(spark):
    profile = quality.column_profile_of(spark.createDataFrame([], "a string, b string"), "t")
    assert sorted(map(tuple, profile.collect())) == [("t", "a", 0, 0, 0, 0, None), ("t", "b", 0, 0, 0, 0, None)]
