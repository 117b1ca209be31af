"""Queries compared with their DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from helpers import assert_same_rows
from trilha.plans import children, reports, silver
from trilha.plans.reference_sql import reference_sql

CASES = {
    "silver_viagem": silver.build_silver_viagem,
    "silver_pagamento": silver.build_silver_pagamento,
    "silver_passagem": silver.build_silver_passagem,
    "silver_trecho": silver.build_silver_trecho,
    "check_trip_primary_key": silver.check_trip_primary_key,
    "check_leg_sequence_unique": silver.check_leg_sequence_unique,
    "agency_spend_summary": reports.agency_spend_summary,
    "monthly_agency_spend": reports.monthly_agency_spend,
    "agency_cumulative_spend": reports.agency_cumulative_spend,
    "trip_status_by_agency": reports.trip_status_by_agency,
    "urgent_trip_share_by_agency": reports.urgent_trip_share_by_agency,
    "confidential_trip_share_by_agency": reports.confidential_trip_share_by_agency,
    "refund_share_by_agency": reports.refund_share_by_agency,
    "per_diem_rate_by_agency": reports.per_diem_rate_by_agency,
    "trip_duration_counts": reports.trip_duration_counts,
    "top_trips_per_agency": reports.top_trips_per_agency,
    "spend_outliers_by_agency": reports.spend_outliers_by_agency,
    "traveller_trip_summary": reports.traveller_trip_summary,
    "trip_destinations": reports.trip_destinations,
    "daily_trips_in_progress": reports.daily_trips_in_progress,
    "overlapping_traveller_trips": reports.overlapping_traveller_trips,
    "trip_child_counts": children.trip_child_counts,
    "cancelled_trips_with_payments": children.cancelled_trips_with_payments,
    "trip_payment_reconciliation": children.trip_payment_reconciliation,
    "ticket_value_reconciliation": children.ticket_value_reconciliation,
    "per_diem_count_check": children.per_diem_count_check,
    "legs_per_trip_distribution": children.legs_per_trip_distribution,
    "paying_unit_totals": children.paying_unit_totals,
    "payment_type_breakdown": children.payment_type_breakdown,
    "payer_agency_mismatch": children.payer_agency_mismatch,
    "spend_by_transport_mode": children.spend_by_transport_mode,
    "late_ticket_purchases": children.late_ticket_purchases,
    "ticket_purchase_lead_time": children.ticket_purchase_lead_time,
    "route_pair_counts": children.route_pair_counts,
    "top_destination_cities": children.top_destination_cities,
    "leg_sequence_gaps": children.leg_sequence_gaps,
    "legs_outside_trip_period": children.legs_outside_trip_period,
    "leg_itinerary_gaps": children.leg_itinerary_gaps,
    "rejection_rate_by_agency": reports.rejection_rate_by_agency,
    "payment_coverage_by_agency": children.payment_coverage_by_agency,
    "repeated_payments": children.repeated_payments,
    "destination_uf_counts": reports.destination_uf_counts,
    "find_orphan_children": silver.find_orphan_children,
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("raw_viagem", "raw_pagamento", "raw_passagem", "raw_trecho"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = CASES[name](spark, folder).toPandas()
    expected = con.execute(reference_sql(name)).df()
    cols = [c for c in got.columns if c in expected.columns]
    assert len(cols) >= len(got.columns) - 1  # a numbered table's identity values are open
    assert_same_rows(got, expected, cols)
