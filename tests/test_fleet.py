"""Busy taxis, waits, missing days, rebilled journeys, rescued lines and forecasts on made-up trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_travel import _trips
from tripmeter.operators import fleet, forecasts, run_comparisons
from tripmeter.plans import trips
from tripmeter.schema import SOURCE_FILE


def ride(taxi, start, end, **fields):
    day = "2016-3-7 {}:00"
    return {"taxi_id": taxi, "trip_start_timestamp": day.format(start), "trip_end_timestamp": end and day.format(end)} | fields


def test_busy_taxis_count_a_taxi_once(spark):
    rows = [
        ride("1", "08:05", "09:00"),
        ride("1", "08:20", "08:40"),  # within the first trip
        ride("1", "09:15", "09:20"),  # goes on without a pause
        ride("2", "08:30", "08:30"),
        ride("3", "08:40", "08:35"),  # ends before it starts, within one quarter hour
        ride(None, "08:30", "08:45"),
        ride("4", "08:30", None),
    ]
    got = [(f"{r[0]:%H:%M}", r[1]) for r in fleet.busy_taxis(_trips(spark, rows + rows)).orderBy("quarter_hour").collect()]
    assert got == [("08:00", 1), ("08:30", 2), ("08:45", 1), ("09:30", 0)]
    assert fleet.busy_taxis(_trips(spark, [])).count() == 0


def test_clock_changes_do_not_shift_quarter_hours(spark):
    """Local times of the hour that summer time skips are kept as written."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        row = {"taxi_id": "1", "trip_start_timestamp": "2016-3-13 02:30:00", "trip_end_timestamp": "2016-3-13 03:00:00"}
        got = [r[0] for r in fleet.busy_taxis(_trips(spark, [row])).orderBy("quarter_hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2016, 3, 13, 3, 15)]


def test_waits_end_with_another_trip(spark):
    rows = [
        ride("1", "08:00", "08:30", dropoff_community_area="5"),
        ride("1", "08:45", "08:45", dropoff_community_area="5"),  # doesn't follow itself
        ride("1", "16:45", "16:50", dropoff_community_area="n/a"),
        ride("2", "09:00", "09:00", dropoff_community_area="6", fare="1"),
        ride("2", "09:00", "09:00", dropoff_community_area="6", fare="2"),  # follows the one above, and the other way round
    ]
    got = {r[0]: tuple(r)[1:] for r in fleet.waits_after_dropoff(_trips(spark, rows + rows[:1])).collect()}
    assert got == {5: (2, 2, 247.5), None: (1, 0, None), 6: (2, 2, 0.0)}
    short = fleet.waits_after_dropoff(_trips(spark, rows), gap_hours=7).where("dropoff_area = 5").first()
    assert (short["followed"], short["median_wait_minutes"]) == (1, 15.0)


def test_a_day_with_few_trips_is_incomplete(spark):
    rows = [
        {"trip_start_timestamp": f"2015-1-{day} 08:00:00", "trip_miles": str(i), SOURCE_FILE: f"f{i}"}
        for day in range(1, 31)
        for i in range(1 if day == 15 else 4)
    ]
    days = {r["day"].timetuple().tm_yday: r for r in fleet.missing_trip_days(_trips(spark, rows + rows), year=2015).collect()}
    assert len(days) == 365 and [d for d, r in days.items() if d < 31 and r["incomplete"]] == [15]
    assert (days[15]["trips"], days[15]["usual_trips"]) == (1, 4.0)  # four trips on four days in January, none on two in February
    assert days[200]["trips"] == 0 and not days[200]["incomplete"]


def test_versions_of_a_journey(spark):
    same = {"trip_seconds": "600", "trip_miles": "2.0", "payment_type": "Cash"}
    rows = [
        ride("1", "08:00", "08:10", trip_total="10", **same),
        ride("1", "08:15", "08:10", trip_total="12.5", **same),
        ride("1", "08:30", "08:10", trip_total="9", **same | {"payment_type": "Credit Card"}),
        ride("1", "08:46", "08:10", trip_total="10", **same),  # too late for the same journey
        ride("1", "08:15", "08:10", trip_total="10", **same | {"trip_miles": "2.1"}),
    ]
    (got,) = fleet.rebilled_trips(_trips(spark, rows + rows)).collect()
    assert (got["versions"], got["cash_excess"], got["first_start"].minute, got["last_start"].minute) == (3, 10.0, 0, 30)


def test_forecast_beats_plain_means(spark):
    tables = data_dir("sf0.01")
    got = trips.pickup_forecast(spark, tables)
    slots = [F.col("pickup_area"), F.dayofweek("hour_start"), F.hour("hour_start")]
    earlier = forecasts.pickup_forecast(trips.raw_trips(spark, tables), "2016-12", prior_trips=0.001)
    plain = {tuple(r)[:2]: r["expected_trips"] for r in earlier.collect()}
    rows = got.collect()
    error = lambda guess: sum((guess(r) - r["trips"]) ** 2 for r in rows)
    assert error(lambda r: r["expected_trips"]) < error(lambda r: plain[tuple(r)[:2]])
    assert len(rows) == len(plain) == 744 * got.select("pickup_area").distinct().count()
    assert got.select(*slots).distinct().count() == 168 * len(rows) // 744


def test_forecast_ignores_the_month_itself(spark):
    def row(start, area="8"):
        return {"trip_start_timestamp": start, "pickup_community_area": area}

    past = [row("2016-11-7 08:15:00"), row("2016-11-14 08:15:00"), row("2015-1-1 08:00:00", "9")]
    month = [row("2016-12-5 08:30:00"), row("2016-12-5 08:30:00"), row("2016-12-5 08:30:00", "10"), row(None)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in forecasts.pickup_forecast(_trips(spark, past + month)).collect()}
    without = {tuple(r)[:2]: r["expected_trips"] for r in forecasts.pickup_forecast(_trips(spark, past)).collect()}
    assert {at: expected for at, (_, expected) in got.items()} == without
    monday = dt.datetime(2016, 12, 5, 8)
    assert got[8, monday] == (2, pytest.approx(2 / 48)) and got[9, monday] == (0, 0.0)
    assert len(got) == 2 * 744


def test_one_change_is_marked(spark):
    """Runs take one and a half times as long from the 20th day on."""
    usual = lambda day, i: 10 + (7 * day + 13 * i) % 29 / 10
    rows = [(f"{day * 86400 + i}.log", "4", "1g", usual(day, i) * (1.5 if day >= 20 else 1)) for day in range(40) for i in range(9)]
    runs = spark.createDataFrame(rows + [("x.log", "4", "1g", 99.0)], "file string, cores string, driver_memory string, total_seconds double")
    got = {r["day"]: r for r in run_comparisons.run_time_changes(runs).collect()}
    change = dt.date(1970, 1, 21)
    assert [day for day, r in got.items() if r["changed"]] == [change]
    assert got[change]["change"] == pytest.approx(1.5, rel=0.05) and got[dt.date(1970, 1, 1)]["before"] is None


def test_shares_of_faster_runs(spark):
    times = {("1", "1g"): [5.0, 7.0, 7.0], ("2", "1g"): [1.0, 7.0], ("2", "2g"): [3.0]}
    rows = [("f", *setting, t) for setting, all_times in times.items() for t in all_times]
    runs = spark.createDataFrame(rows, "file string, cores string, driver_memory string, total_seconds double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in run_comparisons.setting_comparisons(runs).collect()}
    assert got == {
        ("1", "1g", "2", "1g"): (3, 2, pytest.approx(2 / 6)),
        ("2", "1g", "1", "1g"): (2, 3, pytest.approx(4 / 6)),
        ("2", "1g", "2", "2g"): (2, 1, 0.5),
        ("2", "2g", "2", "1g"): (1, 2, 0.5),
    }
    assert run_comparisons.setting_comparisons(runs.limit(0)).count() == 0
