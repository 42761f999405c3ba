"""What trips say about areas, fares and working shifts.

Trips are summed up before anything is grouped by a skewed key (one taxi makes a tenth of all trips,
and many trips have no area), so no task ever holds all trips of one taxi or area.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers
from tripmeter.operators import standard
from tripmeter.schema import SOURCE_FILE, TRIP_FIELDS


def _is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def area_trip_flows(raw: DataFrame) -> DataFrame:
    """Trips from each community area to each other one, with their exact median seconds and total.

    Trips are first counted per area pair and value. A pair has few distinct values (whole seconds,
    cents), however many trips it has, so ranking them by running counts stays small. Unreadable
    and infinite values count as trips but not in the medians; an unknown area is an area of its own.
    """
    measures = F.array(
        F.struct(F.lit("seconds").alias("measure"), standard.seconds_number().cast("double").alias("value")),
        F.struct(F.lit("total").alias("measure"), standard.total_number().alias("value")),
    )
    areas = ["pickup_area", "dropoff_area"]
    values = raw.select(
        numbers.typed_int("pickup_community_area").alias("pickup_area"),
        numbers.typed_int("dropoff_community_area").alias("dropoff_area"),
        F.inline(measures).alias("measure", "value"),
    ).withColumn("value", F.when(_is_finite(F.col("value")), F.col("value")))
    counts = values.groupBy(*areas, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.when(F.col("value").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*areas, "measure")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select("*", F.sum(ranked).over(upto).alias("last"), F.sum(ranked).over(whole).alias("size"))

    def median(measure: str) -> Column:
        mine = (F.col("measure") == measure) & F.col("value").isNotNull()
        lower = F.min(F.when(mine & (F.col("last") * 2 >= F.col("size")), F.col("value")))
        upper = F.min(F.when(mine & (F.col("last") * 2 > F.col("size")), F.col("value")))
        return (lower + upper) / 2

    return placed.groupBy(*areas).agg(
        F.sum(F.when(F.col("measure") == "seconds", F.col("n"))).alias("trips"),
        median("seconds").alias("median_seconds"),
        median("total").alias("median_total"),
    )


def taxi_shifts(raw: DataFrame, gap_hours: int = 8) -> DataFrame:
    """Each taxi's working shifts: first start, last end, trips and takings.

    A trip opens a new shift when it starts more than ``gap_hours`` after all earlier trips of its taxi
    have ended. Records equal in all 20 fields are one trip. Trips without a taxi, a readable start
    or a readable end, or that end before they start, are left out. Trips with the same start share a
    shift, so they are summed first: a taxi then has at most one row per moment of the time span.
    """
    start, end = dates.typed_timestamp("trip_start_timestamp"), dates.typed_timestamp("trip_end_timestamp")
    record = F.unhex(F.sha2(F.to_json(F.struct(*TRIP_FIELDS)), 256))
    trips = raw.select(
        "taxi_id", start.alias("start"), end.alias("end"), standard.total_number().alias("total"), record.alias("record")
    ).where(F.col("taxi_id").isNotNull() & (F.col("end") >= F.col("start")))
    starts = (
        trips.distinct()
        .groupBy("taxi_id", "start")
        .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"), F.sum("total").alias("total"))
    )
    in_order = Window.partitionBy("taxi_id").orderBy("start")
    free_since = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    opens = free_since.isNull() | (F.col("start") > free_since + gap)
    numbered = starts.withColumn("opens", opens.cast("int")).withColumn("shift", F.sum("opens").over(in_order))
    return (
        numbered.groupBy("taxi_id", "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("trips"),
            F.sum("total").alias("takings"),
        )
        .drop("shift")
    )


def _fare_rates(trips: DataFrame, rates=None):
    """Base fare and rates per mile and second that fit ``trips`` best, or None without trips.

    Errors are taken relative to the size of a trip, which bounds the pull of a single absurd fare or
    duration. Given earlier ``rates``, only trips within a quarter of them take part. All trips are
    summed into one row of twelve numbers, from which the three rates follow.
    """
    if rates is not None:
        trips = trips.where(F.abs(_fare(rates) / F.col("fare") - 1) < 0.25)
    weight = F.pow(F.col("fare") + F.col("miles") + F.col("seconds") / 100, F.lit(-2.0))
    terms = [F.lit(1.0), F.col("miles"), F.col("seconds").cast("double")]
    sums = [F.sum(weight * a * b) for a in terms for b in [*terms, F.col("fare")]]
    row = trips.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    if row[0] is None:
        return rates
    system = np.array(row, dtype=float).reshape(3, 4)
    return np.linalg.lstsq(system[:, :3], system[:, 3], rcond=None)[0].tolist()


def _fare(rates) -> Column:
    base, per_mile, per_second = rates
    return F.lit(base) + F.lit(per_mile) * F.col("miles") + F.lit(per_second) * F.col("seconds")


def expected_fares(raw: DataFrame) -> DataFrame:
    """The fares in the latest month's files beside those that earlier months' files lead to expect.

    Only trips over a mile and a minute with a positive fare take part. ``expected_fare`` is a base
    fare plus rates per mile and second, learnt from earlier months alone; null if there is none.
    """
    month = F.regexp_extract(SOURCE_FILE, r"_(\d{4})_(\d{2})_", 2).try_cast("int")
    latest = raw.agg(F.max(month)).first()[0]
    trips = raw.select(
        month.alias("month"),
        SOURCE_FILE,
        "taxi_id",
        "trip_start_timestamp",
        standard.seconds_number().alias("seconds"),
        standard.miles_number().alias("miles"),
        numbers.lenient_double("fare").alias("fare"),
    ).where("miles > 1.0 and seconds > 60 and fare > 0")
    trips = trips.where(_is_finite(F.col("miles")) & _is_finite(F.col("fare")))
    earlier = trips.where(F.col("month") < F.lit(latest))
    rates = _fare_rates(earlier)
    expected = F.lit(None).cast("double") if rates is None else _fare(_fare_rates(earlier, rates))
    return trips.where(F.col("month") == F.lit(latest)).drop("month").withColumn("expected_fare", expected)
