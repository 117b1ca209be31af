"""Gold table, absence periods, fare premiums and audit findings against plain computations."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest

from trilha.plans import audit, children, load, reports
from trilha.plans.silverset import Silver


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def silver(request, spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("silver"))
    load.build_and_publish_silver(spark, f"{data_dir}/{request.param}", root)
    return Silver.from_published(spark, root)


def test_absence_periods(spark, silver):
    trips = defaultdict(list)
    for t in silver.trips.collect():
        named = t.nome_viajante and t.nome_viajante.lower() != "informações protegidas por sigilo"
        if named and t.data_inicio and t.data_fim and t.data_fim >= t.data_inicio and (t.situacao or "").lower() != "não realizada":
            trips[t.nome_viajante].append(t)
    expected = []
    for name, own in trips.items():
        runs = []
        for t in sorted(own, key=lambda t: t.data_inicio):
            if not runs or t.data_inicio > runs[-1][1] + timedelta(days=1):
                runs.append([t.data_inicio, t.data_fim, 0, 0, 0])
            run = runs[-1]
            run[1:] = [max(run[1], t.data_fim), run[2] + 1, run[3] + t.duracao_dias, run[4] + (t.valor_diarias or 0)]
        for first, last, count, trip_days, value in runs:
            days = (last - first).days + 1
            expected.append((name, first, last, days, count, trip_days, trip_days - days, value))
    assert sorted(map(tuple, reports.traveller_absence_periods(spark, silver).collect())) == sorted(expected)


def test_fare_premium(spark, silver):
    starts = {t.id_viagem: t.data_inicio for t in silver.trips.collect()}
    routes = defaultdict(lambda: ([], []))
    for t in children.tickets(spark, silver).collect():
        if t.data_emissao and starts[t.id_viagem] and t.valor_passagem is not None:
            route = (t.meio_transporte, t.cidade_origem_ida, t.uf_origem_ida, t.cidade_destino_ida, t.uf_destino_ida)
            routes[route][(starts[t.id_viagem] - t.data_emissao).days < 10].append(t.valor_passagem)
    expected = {
        (*route, len(early), len(short), median(early), median(short), sum(short) - len(short) * median(early))
        for route, (early, short) in routes.items() if early and short
    }
    assert set(map(tuple, children.short_notice_fare_premium(spark, silver).collect())) == expected


def test_gold_subtotals(spark, silver):
    trips = {t.id_viagem: t for t in silver.trips.collect()}
    expected = defaultdict(lambda: [0] * 7)

    def add(trip, measure, value):
        values = (trip.nome_orgao_superior, trip.data_inicio and trip.data_inicio.replace(day=1), trip.situacao)
        for subset in range(8):
            kept = [bool(subset >> i & 1) for i in range(3)]
            names = ",".join(n for n, k in zip(("nome_orgao_superior", "month", "situacao"), kept) if k)
            expected[names, *(v if k else None for v, k in zip(values, kept))][measure] += value or 0

    for t in trips.values():
        add(t, 0, 1), add(t, 1, t.valor_total)
    for p in children.payments(spark, silver).collect():
        add(trips[p.id_viagem], 2, 1), add(trips[p.id_viagem], 3, p.valor)
    for k in children.tickets(spark, silver).collect():
        add(trips[k.id_viagem], 4, 1), add(trips[k.id_viagem], 5, (k.valor_passagem or 0) + (k.taxa_servico or 0))
    for leg in children.legs(spark, silver).collect():
        add(trips[leg.id_viagem], 6, 1)
    assert {tuple(r)[:4]: list(r)[4:] for r in children.spending_cube(spark, silver).collect()} == dict(expected)


def test_audit_findings(spark, silver):
    expected = defaultdict(set)
    for check, columns in audit.CHECKS:
        for row in check(spark, silver).collect():
            for c in columns:
                expected[row[c]].add(check.__name__)
    got = {r.id_viagem: r.findings for r in audit.findings_of(spark, silver).collect()}
    assert got == {trip: sorted(names) for trip, names in expected.items()}
