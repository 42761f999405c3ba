"""Fares learnt from earlier months, shifts of hand-made trips, and trip files rewritten by month."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmeter.operators import travel
from tripmeter.plans import trips
from tripmeter.schema import SOURCE_FILE, TRIP_FIELDS
from tripmeter.sources import trip_files


def _trips(spark, rows):
    """Raw trips with the given fields, all others null."""
    names = [*TRIP_FIELDS, SOURCE_FILE]
    schema = ", ".join(f"{name} string" for name in names)
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def test_expected_fares_are_close(spark):
    got = trips.expected_fares(spark, data_dir("sf0.01"))
    close = F.abs(F.col("expected_fare") - F.col("fare")) <= 0.1 * F.col("fare")
    rows, right, files = got.agg(F.count("*"), F.count_if(close), F.min(SOURCE_FILE)).first()
    assert rows > 100 and right >= 0.9 * rows and files.startswith("trips_2016_12")


def test_expected_fares_ignore_absurd_values_and_the_latest_month(spark):
    def row(month, miles, seconds, fare):
        file = f"trips_2016_{month:02}_0000.csv"
        return {SOURCE_FILE: file, "trip_miles": str(miles), "trip_seconds": str(seconds), "fare": str(fare)}

    usual = [row(1, m, s, 3 + 2 * m + s / 100) for m in range(2, 9) for s in (100, 500, 900)]
    absurd = [row(1, 2, 100, 9_999), row(1, 2, 2_000_000_000, 8)]
    last = [row(2, 4, 300, 5_000), row(2, 1, 300, 9), row(2, 4, 300, "NaN")]
    (got,) = travel.expected_fares(_trips(spark, usual + absurd + last)).collect()
    assert got["fare"] == 5_000 and got["expected_fare"] == pytest.approx(14, rel=0.01)
    assert travel.expected_fares(_trips(spark, last)).first()["expected_fare"] is None
    assert travel.expected_fares(_trips(spark, [])).count() == 0


def test_a_long_trip_keeps_a_shift_open(spark):
    def row(start, end, total="1"):
        day = "2016-3-7 {}:00:00"
        return {"taxi_id": "7", "trip_start_timestamp": day.format(start), "trip_end_timestamp": end and day.format(end), "trip_total": total}

    rows = [row("00", "10"), row("01", "02"), row("18", "19", "n/a"), row("18", "19", "n/a"), row("20", None), row("12", "11")]
    got = travel.taxi_shifts(_trips(spark, rows)).collect()
    assert [(r["trips"], r["takings"], r["shift_end"].hour) for r in got] == [(3, 2.0, 19)]
    assert sorted(r["trips"] for r in travel.taxi_shifts(_trips(spark, rows), gap_hours=7).collect()) == [1, 2]


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_files_by_month_keep_every_text(spark, scratch, separator):
    texts = [' a ', '"', 'say ""hi""', "\\", '\\"', 'a,b;c|d\te', " \"x\" ", "#1", "'", " Cash", "\\N", "null", "", None, '"\\', ","]
    starts = ["2016-3-7 08:15:00", "2016-03-07 08:15:00", "2015-12-31 23:45:00", "NULL", None]
    rows = [{"taxi_id": t, "company": t, "dropoff_longitude": t, "trip_start_timestamp": starts[i % 5]} for i, t in enumerate(texts)]
    raw = _trips(spark, rows + rows[:3] + [{}])
    folder = os.path.join(scratch, "by-month")
    for _ in range(2):
        trip_files.write_files_by_month(raw, folder, separator)
    got = trip_files.read_files_by_month(spark, folder, separator)
    want = raw.select(*[F.nullif(name, F.lit("")).alias(name) for name in TRIP_FIELDS])
    assert Counter(map(tuple, got.select(*TRIP_FIELDS).collect())) == Counter(map(tuple, want.collect()))
    months = {r["start_month"] for r in got.where("trip_start_timestamp like '2016%'").collect()}
    assert months == {"2016-03"}
    assert {r["start_month"] for r in got.collect()} == {"2016-03", "2015-12", "unknown"}
    typed = trip_files.read_typed_trip_files(spark, folder, separator)
    assert Counter(map(str, typed.select(*TRIP_FIELDS).collect())) == Counter(map(str, trip_files.typed_trips(want).collect()))


def test_files_by_month_drop_a_corrected_start(spark, scratch):
    """The month that a trip left is replaced too, even when no other trip is left in it."""
    folder = os.path.join(scratch, "by-month")
    for start in ("2016-1-31 23:45:00", "2016-2-1 00:00:00"):
        trip_files.write_files_by_month(_trips(spark, [{"taxi_id": "7", "trip_start_timestamp": start}]), folder)
    assert [r["start_month"] for r in trip_files.read_files_by_month(spark, folder).collect()] == ["2016-02"]
    with pytest.raises(FileExistsError, match="by-month"):
        trip_files.write_files_by_month(_trips(spark, []), scratch)
    assert trip_files.read_files_by_month(spark, folder).count() == 1
