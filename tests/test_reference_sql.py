"""Every job with a plain-SQL statement of its result matches DuckDB on the shared tables."""

import os

import pytest

import support
from incident_analytics.plans import (
    estimates,
    export,
    follow_up,
    near_repeats,
    outcomes,
    places,
    quality,
    register,
    reports,
    sql,
    trends,
    upsert,
)
from incident_analytics.streaming import jobs as streaming_jobs

CASES = [
    (export.export_incidents, export.EXPORT_INCIDENTS_SQL),
    (export.export_incidents_json, export.EXPORT_INCIDENTS_JSON_SQL),
    (export.export_incidents_latest, export.EXPORT_INCIDENTS_LATEST_SQL),
    (export.read_street_feed, export.READ_STREET_FEED_SQL),
    (export.read_outcome_feed, export.READ_OUTCOME_FEED_SQL),
    (export.district_from_filename, export.DISTRICT_FROM_FILENAME_SQL),
    (export.outcome_left_join, export.OUTCOME_LEFT_JOIN_SQL),
    (export.schema_check_types, export.SCHEMA_CHECK_TYPES_SQL),
    (export.schema_check, export.SCHEMA_CHECK_SQL),
    (export.outcome_override, export.OUTCOME_OVERRIDE_SQL),
    (export.fill_null_strings, export.FILL_NULL_STRINGS_SQL),
    (export.records_vs_export, export.RECORDS_VS_EXPORT_SQL),
    (upsert.monthly_upsert, upsert.MONTHLY_UPSERT_SQL),
    (reports.kpi_report, reports.KPI_REPORT_SQL),
    (reports.kpi_total_count, reports.KPI_TOTAL_COUNT_SQL),
    (reports.kpi_top_districts, reports.KPI_TOP_DISTRICTS_SQL),
    (reports.kpi_rarest_crime_types, reports.KPI_RAREST_CRIME_TYPES_SQL),
    (reports.kpi_percent_by_district, reports.KPI_PERCENT_BY_DISTRICT_SQL),
    (reports.kpi_percent_total, reports.KPI_PERCENT_TOTAL_SQL),
    (reports.kpi_json_rows, reports.KPI_JSON_ROWS_SQL),
    (reports.kpi_count_by_district_type, reports.KPI_COUNT_BY_DISTRICT_TYPE_SQL),
    (reports.kpi_percent_by_district_type, reports.KPI_PERCENT_BY_DISTRICT_TYPE_SQL),
    (reports.top_types_per_district, reports.TOP_TYPES_PER_DISTRICT_SQL),
    (reports.type_share_within_district, reports.TYPE_SHARE_WITHIN_DISTRICT_SQL),
    (reports.district_type_rollup, reports.DISTRICT_TYPE_ROLLUP_SQL),
    (reports.distinct_crimes_by_district, reports.DISTINCT_CRIMES_BY_DISTRICT_SQL),
    (reports.charge_rate_by_district, reports.CHARGE_RATE_BY_DISTRICT_SQL),
    (sql.sql_view_register, sql.SQL_VIEW_REGISTER_SQL),
    (sql.sql_missing_district, sql.SQL_MISSING_DISTRICT_SQL),
    (sql.sql_adhoc, sql.SQL_ADHOC_SQL),
    (sql.sql_script, sql.SQL_SCRIPT_SQL),
    (reports.report_any_column, reports.REPORT_ANY_COLUMN_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.force_mismatch, quality.FORCE_MISMATCH_SQL),
    (quality.coordinate_quality, quality.COORDINATE_QUALITY_SQL),
    (quality.crime_type_variants, quality.CRIME_TYPE_VARIANTS_SQL),
    (quality.duplicate_street_lines, quality.DUPLICATE_STREET_LINES_SQL),
    (quality.dedup_street_reports, quality.DEDUP_STREET_REPORTS_SQL),
    (quality.conflicting_crime_ids, quality.CONFLICTING_CRIME_IDS_SQL),
    (quality.cross_district_ids, quality.CROSS_DISTRICT_IDS_SQL),
    (quality.republished_changes, quality.REPUBLISHED_CHANGES_SQL),
    (quality.late_street_rows, quality.LATE_STREET_ROWS_SQL),
    (quality.feed_header_check, quality.FEED_HEADER_CHECK_SQL),
    (quality.feed_column_order_check, quality.FEED_COLUMN_ORDER_CHECK_SQL),
    (quality.file_row_counts, quality.FILE_ROW_COUNTS_SQL),
    (quality.feed_coverage_gaps, quality.FEED_COVERAGE_GAPS_SQL),
    (quality.quarantine_bad_headers, quality.QUARANTINE_BAD_HEADERS_SQL),
    (outcomes.orphan_outcomes, outcomes.ORPHAN_OUTCOMES_SQL),
    (outcomes.crimes_without_outcome, outcomes.CRIMES_WITHOUT_OUTCOME_SQL),
    (outcomes.outcome_multiplicity, outcomes.OUTCOME_MULTIPLICITY_SQL),
    (outcomes.outcome_before_crime, outcomes.OUTCOME_BEFORE_CRIME_SQL),
    (outcomes.months_to_outcome, outcomes.MONTHS_TO_OUTCOME_SQL),
    (outcomes.outcome_history, outcomes.OUTCOME_HISTORY_SQL),
    (outcomes.outcome_transitions, outcomes.OUTCOME_TRANSITIONS_SQL),
    (trends.monthly_counts_by_district, trends.MONTHLY_COUNTS_BY_DISTRICT_SQL),
    (trends.month_over_month_change, trends.MONTH_OVER_MONTH_CHANGE_SQL),
    (trends.rolling_three_month_counts, trends.ROLLING_THREE_MONTH_COUNTS_SQL),
    (trends.district_rank_by_month, trends.DISTRICT_RANK_BY_MONTH_SQL),
    (trends.monthly_spikes, trends.MONTHLY_SPIKES_SQL),
    (trends.monthly_trend_forecast, trends.MONTHLY_TREND_FORECAST_SQL),
    (places.grid_cell_counts, places.GRID_CELL_COUNTS_SQL),
    (places.lsoa_counts, places.LSOA_COUNTS_SQL),
    (places.repeat_locations, places.REPEAT_LOCATIONS_SQL),
    (places.top_locations_per_district, places.TOP_LOCATIONS_PER_DISTRICT_SQL),
    (estimates.approx_top_locations, estimates.APPROX_TOP_LOCATIONS_SQL),
    (follow_up.unresolved_curve_by_district, follow_up.UNRESOLVED_CURVE_BY_DISTRICT_SQL),
    (follow_up.open_share_by_month, follow_up.OPEN_SHARE_BY_MONTH_SQL),
    (follow_up.outcome_history_latest_change, follow_up.OUTCOME_HISTORY_LATEST_CHANGE_SQL),
    (near_repeats.near_repeat_patterns, near_repeats.NEAR_REPEAT_PATTERNS_SQL),
    (register.crime_register, register.CRIME_REGISTER_SQL),
    (register.crime_versions, register.CRIME_VERSIONS_SQL),
    (register.published_table_delta, register.PUBLISHED_TABLE_DELTA_SQL),
    (quality.district_repair, quality.DISTRICT_REPAIR_SQL),
    (places.hot_spot_changes, places.HOT_SPOT_CHANGES_SQL),
    (reports.district_peer_comparison, reports.DISTRICT_PEER_COMPARISON_SQL),
    (streaming_jobs.stream_district_month_counts, trends.MONTHLY_COUNTS_BY_DISTRICT_SQL),
    (streaming_jobs.stream_latest_outcome, streaming_jobs.STREAM_LATEST_OUTCOME_SQL),
    (streaming_jobs.stream_dedup_crimes, streaming_jobs.STREAM_DEDUP_CRIMES_SQL),
    (streaming_jobs.stream_late_outcomes, streaming_jobs.STREAM_LATE_OUTCOMES_SINGLE_BATCH_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, size, job, statement):
    tables_dir = f"{data_root}/{size}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {size} tables")
    got = support.rows_of(job(spark, tables_dir))
    expected = support.duck(tables_dir).execute(statement).fetchall()
    assert support.mismatch(got, expected) is None


def test_sql_preview_is_sub_multiset(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    got = support.rows_of(sql.sql_preview(spark, tables_dir))
    table = support.duck(tables_dir).execute(sql.SQL_VIEW_REGISTER_SQL).fetchall()
    assert len(got) == min(10, len(table))
    remaining = {}
    for r in table:
        remaining[r] = remaining.get(r, 0) + 1
    for r in got:
        match = next((k for k, n in remaining.items() if n > 0 and support.mismatch([r], [k]) is None), None)
        assert match is not None
        remaining[match] -= 1
