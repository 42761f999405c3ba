"""Hand-checked totals of the three rule sets over the edge-case trip files."""

import os

import pytest

from tests.edge_rows import (
    BAD_START_CASH,
    EDGE_ROWS,
    NAN_MILES,
    write_trip_file,
)
from tripmeter.operators import imputed, quality, standard
from tripmeter.plans import trips
from tripmeter.schema import SOURCE_FILE, TRIP_FIELDS
from tripmeter.sources import trip_files


def _as_dict(rows):
    return {r["month"]: r["total"] for r in rows}


@pytest.fixture()
def edge_folder(scratch):
    write_trip_file(os.path.join(scratch, "data"), "trips_2016_01_0000.csv", EDGE_ROWS)
    return scratch


def test_nan_miles_pass_raw_text_rules_only(spark, edge_folder):
    data = os.path.join(edge_folder, "data")
    write_trip_file(data, "trips_2016_11_0001.csv", [NAN_MILES])
    raw = trip_files.scan_raw_trips(spark, os.path.join(data, "*.csv"))
    assert _as_dict(standard.monthly_cash_totals(raw).collect())[11] == 131072.0
    typed = trip_files.read_typed_trip_files(spark, os.path.join(data, "*.csv"))
    assert 11 not in _as_dict(imputed.monthly_cash_totals_imputed(typed).collect())


def test_default_filling_rules(spark, edge_folder):
    data = os.path.join(edge_folder, "data")
    typed = trip_files.read_typed_trip_files(spark, os.path.join(data, "*.csv"))
    got = _as_dict(imputed.monthly_cash_totals_imputed(typed).collect())
    assert got == {1: 8195.0, 2: 64.0, 5: 0.0, 7: 32768.0, 8: 65536.0, 10: 4096.0}
    write_trip_file(data, "trips_2016_09_0001.csv", [BAD_START_CASH])
    typed = trip_files.read_typed_trip_files(spark, os.path.join(data, "*.csv"))
    assert _as_dict(imputed.monthly_cash_totals_imputed(typed).collect())[1] == 8195.5


def test_parse_error_counts(spark, edge_folder):
    raw = trip_files.scan_raw_trips(spark, os.path.join(edge_folder, "data", "*.csv"))
    row = quality.parse_error_counts(raw).collect()[0].asDict()
    assert row == {
        "start_errors": 1,
        "end_errors": 1,
        "seconds_errors": 3,
        "miles_errors": 1,
        "total_errors": 1,
        "all_errors": 7,
    }


def test_month_names_in_binary_order(spark, edge_folder):
    raw = trip_files.scan_raw_trips(spark, os.path.join(edge_folder, "data", "*.csv"))
    rows = [(r["month"], r["total"]) for r in standard.monthly_cash_totals_named(raw).collect()]
    assert rows == [
        ("2017-01", 8192.0),
        ("APRIL", 256.0),
        ("AUGUST", 65536.0),
        ("JANUARY", 3.0),
        ("JULY", 32768.0),
        ("MAY", None),
        ("OCTOBER", 4096.0),
    ]


def test_union_with_itself_doubles_totals(spark, edge_folder):
    raw = trip_files.scan_raw_trips(spark, os.path.join(edge_folder, "data", "*.csv"))
    once = _as_dict(standard.monthly_cash_totals(raw).collect())
    twice = _as_dict(standard.monthly_cash_totals(trip_files.union_by_position([raw, raw])).collect())
    assert twice == {m: (None if t is None else 2 * t) for m, t in once.items()}


def test_any_few_monthly_rows(spark, edge_folder):
    """Which rows come is open; each must be a right one."""
    typed = trip_files.read_typed_trip_files(spark, os.path.join(edge_folder, "data", "*.csv"))
    totals = imputed.monthly_cash_totals_imputed(typed)
    right = {(1, 8195.0), (2, 64.0), (5, 0.0), (7, 32768.0), (8, 65536.0), (10, 4096.0)}
    few = {(r["month"], r["total"]) for r in imputed.take_rows(totals, 4).collect()}
    assert len(few) == 4 and few < right
    assert {(r["month"], r["total"]) for r in imputed.take_rows(totals, 99).collect()} == right


def _stored(spark, scratch, rows):
    """A table folder that holds ``taxi_trips`` with the given fields, all others null."""
    names = [*TRIP_FIELDS, SOURCE_FILE]
    table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    table.write.parquet(os.path.join(scratch, "taxi_trips.parquet"))
    return scratch


def test_months_of_typed_starts(spark, scratch):
    starts = ["2016-3-7 08:15:00", "2016-03-07 08:15:00", "2016-12-31 23:45:00", "2016-2-30 08:00:00", "2016-3-7", "NULL", None]
    tables = _stored(spark, scratch, [{"trip_start_timestamp": s} for s in starts])
    got = {(str(r["trip_start_timestamp"]), r["month"]) for r in trips.month_of_timestamp(spark, tables).collect()}
    assert got == {("2016-03-07 08:15:00", 3), ("2016-12-31 23:45:00", 12)}


def test_estimates_of_monthly_cash_trips(spark):
    """One hundred taxis with ten trips each in March; trips of taxi i cost i dollars."""
    fields = "trip_start_timestamp string, trip_seconds string, trip_miles string, payment_type string, taxi_id string, trip_total string"
    rows = [("2016-3-7 08:15:00", "600", "2", "Cash", str(i), str(i)) for i in range(1, 101) for _ in range(10)]
    raw = spark.createDataFrame(rows + [("2016-3-7 08:15:00", "60", "2", "Cash", "x", "9999")], fields)
    assert tuple(standard.approx_trip_total_quantiles(raw).first()) == (3, 1000, 50.0, 90.0, 99.0)
    month, taxis = standard.approx_distinct_taxis_by_month(raw).first()
    assert month == 3 and abs(taxis - 100) <= 5
    sample = standard.sampled_monthly_cash_totals(raw, fraction=0.5).first()
    assert 400 < sample["sampled_trips"] < 600 and abs(sample["total"] / 50_500 - 1) < 0.2
    assert standard.sampled_monthly_cash_totals(raw, fraction=1.0).first()["total"] == 50_500.0


def test_many_trip_files_are_stacked_with_few_scans(spark, scratch):
    paths = [write_trip_file(scratch, f"trips_2016_01_{i:04}.csv", EDGE_ROWS[:3]) for i in range(5)]
    stacked = trip_files.union_trip_files(spark, paths)
    one = trip_files.scan_raw_trips(spark, paths[0])
    assert sorted(map(str, stacked.collect())) == sorted(5 * list(map(str, one.collect())))
    assert stacked._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert trip_files.union_trip_files(spark, paths[:1]).count() == 3
