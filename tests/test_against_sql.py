"""Every table job against its DuckDB formulation, on the regular and the odd tables."""

import pytest

from tests.compare import duck, same_rows
from tests.conftest import data_dir
from tripmeter.plans import feed, feed_sql, run_logs, run_logs_sql, trips, trips_sql

CASES = [
    (trips.monthly_cash_totals, trips_sql.MONTHLY_CASH_TOTALS, True),
    (trips.first_months, trips_sql.FIRST_MONTHS, True),
    (trips.coerce_trip_numbers, trips_sql.COERCE_TRIP_NUMBERS, False),
    (trips.filter_duration, trips_sql.FILTER_DURATION, False),
    (trips.filter_distance, trips_sql.FILTER_DISTANCE, False),
    (trips.filter_payment_equals, trips_sql.FILTER_PAYMENT_EQUALS, False),
    (trips.filter_payment_contains, trips_sql.FILTER_PAYMENT_CONTAINS, False),
    (trips.qualifying_trips, trips_sql.QUALIFYING_TRIPS, False),
    (trips.strip_time, trips_sql.STRIP_TIME, False),
    (trips.month_of_text, trips_sql.MONTH_OF_TEXT, False),
    (trips.year_month_key, trips_sql.YEAR_MONTH_KEY, False),
    (trips.year_month_cash_totals, trips_sql.YEAR_MONTH_CASH_TOTALS, True),
    (trips.monthly_totals_by_payment_type, trips_sql.MONTHLY_TOTALS_BY_PAYMENT_TYPE, False),
    (trips.monthly_cash_trip_stats, trips_sql.MONTHLY_CASH_TRIP_STATS, False),
    (trips.monthly_cash_totals_dedup, trips_sql.MONTHLY_CASH_TOTALS_DEDUP, True),
    (trips.top_taxis_by_cash_total, trips_sql.TOP_TAXIS_BY_CASH_TOTAL, True),
    (trips.company_monthly_cash_totals, trips_sql.COMPANY_MONTHLY_CASH_TOTALS, False),
    (trips.threshold_sensitivity, trips_sql.THRESHOLD_SENSITIVITY, False),
    (trips.count_trips, trips_sql.COUNT_TRIPS, False),
    (trips.normalized_cash_totals, trips_sql.NORMALIZED_CASH_TOTALS, True),
    (trips.parse_error_counts, trips_sql.PARSE_ERROR_COUNTS, False),
    (trips.data_quality_by_file, trips_sql.DATA_QUALITY_BY_FILE, False),
    (trips.duplicate_trip_rows, trips_sql.DUPLICATE_TRIP_ROWS, False),
    (trips.payment_type_profile, trips_sql.PAYMENT_TYPE_PROFILE, False),
    (trips.payment_label, trips_sql.PAYMENT_LABEL, False),
    (trips.late_delivered_trips, trips_sql.LATE_DELIVERED_TRIPS, False),
    (trips.trip_total_mismatch, trips_sql.TRIP_TOTAL_MISMATCH, False),
    (trips.clean_trips, trips_sql.CLEAN_TRIPS, False),
    (trips.month_or_default, trips_sql.MONTH_OR_DEFAULT, False),
    (trips.numeric_or_zero, trips_sql.NUMERIC_OR_ZERO, False),
    (trips.month_amount_pairs, trips_sql.MONTH_AMOUNT_PAIRS, False),
    (trips.sum_by_month, trips_sql.SUM_BY_MONTH, False),
    (trips.file_month_subtotals, trips_sql.FILE_MONTH_SUBTOTALS, False),
    (trips.merge_subtotals, trips_sql.MERGE_SUBTOTALS, False),
    (trips.fill_months, trips_sql.FILL_MONTHS, True),
    (trips.area_trip_flows, trips_sql.AREA_TRIP_FLOWS, False),
    (trips.taxi_shifts, trips_sql.TAXI_SHIFTS, False),
    (trips.busy_taxis, trips_sql.BUSY_TAXIS, False),
    (trips.waits_after_dropoff, trips_sql.WAITS_AFTER_DROPOFF, False),
    (trips.missing_trip_days, trips_sql.MISSING_TRIP_DAYS, False),
    (trips.rebilled_trips, trips_sql.REBILLED_TRIPS, False),
    (feed.recovered_feed_trips, feed_sql.RECOVERED_FEED_TRIPS, False),
    (run_logs.run_time_changes, run_logs_sql.RUN_TIME_CHANGES, False),
    (run_logs.setting_comparisons, run_logs_sql.SETTING_COMPARISONS, False),
    (run_logs.run_time_by_file_delay, run_logs_sql.RUN_TIME_BY_FILE_DELAY, False),
    (run_logs.run_time_by_host, run_logs_sql.RUN_TIME_BY_HOST, False),
    (run_logs.run_table, run_logs_sql.RUN_TABLE, False),
    (run_logs.extract_cores, run_logs_sql.EXTRACT_CORES, False),
    (run_logs.extract_driver_memory, run_logs_sql.EXTRACT_DRIVER_MEMORY, False),
    (run_logs.extract_total_seconds, run_logs_sql.EXTRACT_TOTAL_SECONDS, False),
    (run_logs.run_timing_breakdown, run_logs_sql.RUN_TIMING_BREAKDOWN, False),
    (run_logs.config_sweep_summary, run_logs_sql.CONFIG_SWEEP_SUMMARY, False),
    (run_logs.core_speedup, run_logs_sql.CORE_SPEEDUP, False),
    (run_logs.slow_run_outliers, run_logs_sql.SLOW_RUN_OUTLIERS, False),
    (run_logs.sweep_grid_counts, run_logs_sql.SWEEP_GRID_COUNTS, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, ordered):
    tables = data_dir(folder)
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    problem = same_rows(got, want, ordered)
    assert not problem, problem
