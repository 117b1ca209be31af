"""The named queries and jobs of the library, for the command line."""

from __future__ import annotations

from trilha.plans import audit, children, history, ingest, jobs, lasting, load, matching, quality, reports, silver, trip_cost
from trilha.streaming import agency_report, deliveries

QUERIES = {
    # delivered archives
    "expand_archives": jobs.expand_archives,
    "check_archive_paths": ingest.check_archive_paths,
    "check_manifest": ingest.check_manifest,
    "route_delivery_files": ingest.route_delivery_files,
    "decode_cp1252_check": ingest.decode_cp1252_check,
    "check_csv_header": ingest.check_csv_header,
    "check_csv_records": ingest.check_csv_records,
    "archive_validation_report": ingest.archive_validation_report,
    "scan_trip_files": ingest.scan_trip_files,
    "raw_load_counts": ingest.raw_load_counts,
    "merge_deliveries_latest_wins": jobs.merge_deliveries_latest_wins,
    "repeated_deliveries": ingest.repeated_deliveries,
    "ingest_raw_snapshot": load.ingest_raw_snapshot,
    "stream_ingest_deliveries": deliveries.stream_ingest_deliveries,
    "stream_agency_spend_summary": agency_report.stream_agency_spend_summary,
    "agency_report_state": agency_report.agency_report_state,
    "archive_row_lineage": lasting.archive_row_lineage,
    "replay_raw_loads": lasting.replay_raw_loads,
    "append_deliveries_once": lasting.append_deliveries_once,
    "refresh_silver_from_deliveries": lasting.refresh_silver_from_deliveries,
    "recover_rejected_deliveries": lasting.recover_rejected_deliveries,
    "trip_version_history": history.trip_version_history,
    "agency_spend_restatements": history.agency_spend_restatements,
    # raw table quality
    "raw_column_profile": quality.raw_column_profile,
    "raw_duplicate_rows": quality.raw_duplicate_rows,
    "revised_trip_versions": quality.revised_trip_versions,
    "agency_name_variants": quality.agency_name_variants,
    "trip_id_format_anomalies": quality.trip_id_format_anomalies,
    # Silver layer and rules
    "build_silver_viagem": jobs.build_silver_viagem,
    "build_silver_pagamento": jobs.build_silver_pagamento,
    "build_silver_passagem": jobs.build_silver_passagem,
    "build_silver_trecho": jobs.build_silver_trecho,
    "build_silver_layer": jobs.build_silver_layer,
    "build_gold_layer": jobs.build_gold_layer,
    "rule_violation_counts": silver.rule_violation_counts,
    "rejected_trip_rows": silver.rejected_trip_rows,
    "rejected_child_rows": silver.rejected_child_rows,
    "find_orphan_children": silver.find_orphan_children,
    "check_trip_primary_key": silver.check_trip_primary_key,
    "check_leg_sequence_unique": silver.check_leg_sequence_unique,
    "unparsable_values": silver.unparsable_values,
    # reports
    "agency_spend_summary": jobs.agency_spend_summary,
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
    "approx_spend_percentiles_by_agency": reports.approx_spend_percentiles_by_agency,
    "approx_distinct_travellers_by_agency": reports.approx_distinct_travellers_by_agency,
    "traveller_trip_summary": reports.traveller_trip_summary,
    "trip_destinations": reports.trip_destinations,
    "destination_uf_counts": reports.destination_uf_counts,
    "daily_trips_in_progress": reports.daily_trips_in_progress,
    "overlapping_traveller_trips": reports.overlapping_traveller_trips,
    "traveller_absence_periods": reports.traveller_absence_periods,
    "trip_audit_findings": audit.trip_audit_findings,
    "rejection_rate_by_agency": reports.rejection_rate_by_agency,
    "trip_child_counts": children.trip_child_counts,
    "cancelled_trips_with_payments": children.cancelled_trips_with_payments,
    "trip_payment_reconciliation": children.trip_payment_reconciliation,
    "ticket_value_reconciliation": children.ticket_value_reconciliation,
    "per_diem_count_check": children.per_diem_count_check,
    "legs_per_trip_distribution": children.legs_per_trip_distribution,
    "paying_unit_totals": children.paying_unit_totals,
    "payment_type_breakdown": children.payment_type_breakdown,
    "payer_agency_mismatch": children.payer_agency_mismatch,
    "payment_coverage_by_agency": children.payment_coverage_by_agency,
    "repeated_payments": children.repeated_payments,
    "spend_by_transport_mode": children.spend_by_transport_mode,
    "late_ticket_purchases": children.late_ticket_purchases,
    "ticket_purchase_lead_time": children.ticket_purchase_lead_time,
    "short_notice_fare_premium": children.short_notice_fare_premium,
    "route_pair_counts": children.route_pair_counts,
    "top_destination_cities": children.top_destination_cities,
    "approx_frequent_routes": children.approx_frequent_routes,
    "leg_sequence_gaps": children.leg_sequence_gaps,
    "legs_outside_trip_period": children.legs_outside_trip_period,
    "leg_itinerary_gaps": children.leg_itinerary_gaps,
    "city_connectivity_components": children.city_connectivity_components,
    "conform_city_names": matching.conform_city_names,
    "reconcile_tickets_with_legs": matching.reconcile_tickets_with_legs,
    "resolve_travellers": matching.resolve_travellers,
    "expected_trip_cost": trip_cost.expected_trip_cost,
}
