"""Names of the ready-made jobs and the functions that build them."""

from __future__ import annotations

import os

from strata.plans import api, pages, production, reports, verification, wells

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

JOBS = {
    "current_versions": wells.current_versions,
    "previous_versions": wells.previous_versions,
    "all_versions": wells.all_versions,
    "version_display_order": wells.version_display_order,
    "activity_span": wells.activity_span,
    "production_snapshot_as_of": wells.production_snapshot_as_of,
    "activity_span_as_of": wells.activity_span_as_of,
    "wells_as_of": wells.wells_as_of,
    "well_header": wells.well_header,
    "well_header_as_of": wells.well_header_as_of,
    "version_timeline": wells.version_timeline,
    "expected_version_headers": wells.expected_version_headers,
    "well_attribute_changes": wells.well_attribute_changes,
    "empty_placeholder": wells.empty_placeholder,
    "missing_wells": wells.missing_wells,
    "version_visible_facts": production.version_visible_facts,
    "wells_with_production": production.wells_with_production,
    "production_for_requested_wells": production.production_for_requested_wells,
    "production_volume_series": production.production_volume_series,
    "duplicate_production_dates": production.duplicate_production_dates,
    "late_production_records": production.late_production_records,
    "monthly_volumes_as_of": production.monthly_volumes_as_of,
    "production_changes_between": production.production_changes_between,
    "production_restatements": production.production_restatements,
    "history_integrity_audit": production.history_integrity_audit,
    "apply_production_changes": production.apply_production_changes,
    "load_production_tables": production.load_production_tables,
    "revision_chain_check": production.revision_chain_check,
    "hot_wells": production.hot_wells,
    "status_counts": reports.status_counts,
    "run_summary": reports.run_summary,
    "duration_stats": reports.duration_stats,
    "result_rollup": reports.result_rollup,
    "failure_categories": reports.failure_categories,
    "run_history": reports.run_history,
    "run_status_changes": reports.run_status_changes,
    "flaky_checks": reports.flaky_checks,
    "failure_streaks": reports.failure_streaks,
    "daily_check_trend": reports.daily_check_trend,
    "check_duration_percentiles": reports.check_duration_percentiles,
    "distinct_failing_checks_approx": reports.distinct_failing_checks_approx,
    "store_check_results": reports.store_check_results,
    "latest_response_per_request": api.latest_response_per_request,
    "parse_response_bodies": api.parse_response_bodies,
    "check_status_code": api.check_status_code,
    "check_field": api.check_field,
    "check_message": api.check_message,
    "check_json_schema": api.check_json_schema,
    "check_required_keys": api.check_required_keys,
    "response_schema_drift": api.response_schema_drift,
    "unchecked_schema_keywords": api.unchecked_schema_keywords,
    "endpoint_field_profile": api.endpoint_field_profile,
    "json_diff": api.json_diff,
    "assign_priority": api.assign_priority,
    "response_differences": api.response_differences,
    "difference_hotspots": api.difference_hotspots,
    "quality_gate": api.quality_gate,
    "custom_priority": api.custom_priority,
    "custom_reporter": api.custom_reporter,
    "json_attribute": api.json_attribute,
    "json_pluck": api.json_pluck,
    "request_urls": api.request_urls,
    "retry_outcomes": api.retry_outcomes,
    "response_latency_percentiles": api.response_latency_percentiles,
    "api_response_validation": api.api_response_validation,
    "extract_page_fields": pages.extract_page_fields,
    "extract_page_options": pages.extract_page_options,
    "parse_version_labels": pages.parse_version_labels,
    "parse_period_end": pages.parse_period_end,
    "parse_page_dates": pages.parse_page_dates,
    "check_page_link": pages.check_page_link,
    "normalize_page_urls": pages.normalize_page_urls,
    "select_version": pages.select_version,
    "header_field_reconciliation": pages.header_field_reconciliation,
    "milestone_date_check": pages.milestone_date_check,
    "field_mismatch_rates": pages.field_mismatch_rates,
    "version_field_reconciliation_all_versions": pages.version_field_reconciliation_all_versions,
    "version_page_coverage": pages.version_page_coverage,
    "version_list_reconciliation": pages.version_list_reconciliation,
    "well_verification_summary": pages.well_verification_summary,
    "verification_run": verification.verification_run,
}


def reference_sql(name: str) -> str | None:
    """The DuckDB statement describing job ``name``, if one is kept."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    return sorted(n for n in JOBS if reference_sql(n) is not None)
