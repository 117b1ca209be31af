"""Approximate reports checked against exact answers computed from the accepted trips."""

from __future__ import annotations

import math

from trilha.plans import children, reports
from trilha.plans.silver import build_silver_trecho, build_silver_viagem


def test_percentiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/odd"
    trips = build_silver_viagem(spark, folder).toPandas()
    trips = trips[trips["valor_total"].notna()]
    got = reports.approx_spend_percentiles_by_agency(spark, folder).toPandas()
    for _, row in got.iterrows():
        values = sorted(float(v) for v in trips.loc[trips["nome_orgao_superior"] == row["nome_orgao_superior"], "valor_total"])
        n = len(values)
        assert row["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_travellers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    trips = build_silver_viagem(spark, folder).toPandas()
    trips = trips[trips["nome_viajante"].notna()]
    exact = trips.groupby("nome_orgao_superior")["nome_viajante"].nunique()
    counts = trips.groupby("nome_orgao_superior").size()
    for _, row in reports.approx_distinct_travellers_by_agency(spark, folder).toPandas().iterrows():
        agency = row["nome_orgao_superior"]
        assert row["trips"] == counts[agency]
        assert abs(row["travellers"] - exact[agency]) <= 0.05 * exact[agency]


def test_frequent_routes_meet_support_bounds(spark, data_dir):
    folder = f"{data_dir}/odd"
    legs = build_silver_trecho(spark, folder).toPandas()
    keys = ["origem_cidade", "origem_uf", "destino_cidade", "destino_uf"]
    exact = legs.fillna("<null>").groupby(keys).size()
    n = len(legs)
    got = children.approx_frequent_routes(spark, folder).toPandas().fillna("<null>")
    returned = {tuple(r[k] for k in keys): r["legs"] for _, r in got.iterrows()}
    for route, count in exact.items():
        if count >= 0.001 * n:
            assert route in returned
    for route, legs_count in returned.items():
        assert exact[route] >= 0.0009 * n
        assert abs(legs_count - exact[route]) <= 0.0001 * n
