"""Plan shape: pushdown, pruning, no Python in the hot path, one scan, partial aggregation."""

from tests.conftest import data_dir
from tripmeter.plans import run_logs, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_payment_filter_and_prunes_columns(spark):
    plan = _plan(trips.monthly_cash_totals(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(payment_type), EqualTo(payment_type,Cash)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert len(scan) == 1
    assert "ReadSchema: struct<trip_start_timestamp:string,trip_seconds:string,trip_miles:string,trip_total:string" in scan[0]
    for unused in ("taxi_id", "fare", "company", "source_file", "pickup_latitude"):
        assert unused not in scan[0]


def test_no_python_evaluation_in_table_jobs(spark):
    for job in (trips.monthly_cash_totals, trips.threshold_sensitivity, trips.data_quality_by_file, run_logs.config_sweep_summary):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_monthly_totals_aggregate_partially_before_the_shuffle(spark):
    plan = _plan(trips.monthly_cash_totals(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan


def test_threshold_sensitivity_reads_the_table_once(spark):
    plan = _plan(trips.threshold_sensitivity(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
