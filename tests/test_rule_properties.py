"""Properties of the Silver rules on generated raw rows (made up for the tests)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trilha.operators.rules import accepted, rejected
from trilha.plans.silver import accepted_trips, child_rows, trip_rows
from trilha.specs import RAW_TRECHO, RAW_VIAGEM, SILVER_TRECHO

ids = st.sampled_from(["0000000000000000001", "0000000000000000002", " 0000000000000000003", "", "4"])
amounts = st.sampled_from(["10,00", "-1,00", "1.234,50", "", "abc", "99999999,995", "0,004"])
dates = st.sampled_from(["01/03/2025", "31/02/2025", "", "2025-03-01", "15/03/2025"])
seqs = st.sampled_from(["1", "01", "2", "", "x", "3"])


def _trip(values):
    row = {c: "" for c, _ in RAW_VIAGEM}
    row.update(values)
    return tuple(row[c] for c, _ in RAW_VIAGEM)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(ids, amounts, dates, dates, st.sampled_from(["Agência A", "", "  "])), min_size=1, max_size=25),
    st.lists(st.tuples(ids, seqs, amounts), min_size=0, max_size=25),
)
def test_accepted_plus_rejected_is_input_and_accepted_rows_keep_every_rule(spark, trips_in, legs_in):
    raw_trips = spark.createDataFrame(
        [_trip({"identificador_processo_viagem": i, "valor_diarias": a, "periodo_data_inicio": s,
                "periodo_data_fim": e, "nome_orgao_superior": ag}) for i, a, s, e, ag in trips_in],
        ", ".join(f"{c} string" for c, _ in RAW_VIAGEM),
    )
    rows = trip_rows(raw_trips)
    assert accepted(rows).count() + rejected(rows).count() == len(trips_in)
    ok = accepted_trips(raw_trips).collect()
    ids_ok = [r.id_viagem for r in ok]
    assert len(ids_ok) == len(set(ids_ok))
    assert all(r.nome_orgao_superior is not None and (r.valor_diarias is None or r.valor_diarias >= 0) for r in ok)

    leg_rows = []
    for i, s, d in legs_in:
        row = {c: "" for c, _ in RAW_TRECHO}
        row.update(identificador_processo_viagem=i, sequencia_trecho=s, numero_diarias=d)
        leg_rows.append(tuple(row[c] for c, _ in RAW_TRECHO))
    raw_legs = spark.createDataFrame(leg_rows, ", ".join(f"{c} string" for c, _ in RAW_TRECHO))
    legs = child_rows(raw_legs, SILVER_TRECHO, accepted_trips(raw_trips))
    assert accepted(legs).count() + rejected(legs).count() == len(legs_in)
    good = accepted(legs).collect()
    assert all(r.id_viagem in ids_ok for r in good)
    pairs = [(r.id_viagem, r.sequencia_trecho) for r in good if r.sequencia_trecho is not None]
    assert len(pairs) == len(set(pairs))
    assert legs.filter(F.size("violations") != F.size(F.array_distinct("violations"))).count() == 0
