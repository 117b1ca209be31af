"""Reports over a published Silver run equal the same reports built from raw tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from trilha.plans import children, load, reports
from trilha.plans.silverset import Silver

REPORTS = [
    reports.agency_spend_summary, reports.monthly_agency_spend, reports.agency_cumulative_spend,
    reports.trip_status_by_agency, reports.top_trips_per_agency, reports.traveller_trip_summary,
    reports.destination_uf_counts, reports.overlapping_traveller_trips, reports.approx_distinct_travellers_by_agency,
    children.trip_child_counts, children.trip_payment_reconciliation, children.ticket_value_reconciliation,
    children.per_diem_count_check, children.paying_unit_totals, children.payer_agency_mismatch,
    children.late_ticket_purchases, children.ticket_purchase_lead_time, children.route_pair_counts,
    children.top_destination_cities, children.legs_outside_trip_period, children.leg_itinerary_gaps,
    children.payment_coverage_by_agency, children.repeated_payments,
]


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("silver"))
    load.build_and_publish_silver(spark, f"{data_dir}/odd", root)
    return Silver.from_published(spark, root)


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_report_over_published_silver(spark, data_dir, published, report):
    from_raw = report(spark, f"{data_dir}/odd").toPandas()
    from_silver = report(spark, published).toPandas()
    assert_same_rows(from_silver, from_raw)
