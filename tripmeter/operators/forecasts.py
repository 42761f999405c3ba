"""Forecasts of trips from the time before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers
from tripmeter.functions.once import select_once
from tripmeter.sources.checkpoints import checkpointed

WEEKS = 48
HOUR, WEEK_HOURS = 3600, 168


def pickup_forecast(raw: DataFrame, month: str = "2016-12", prior_trips: float = 100.0) -> DataFrame:
    """Trips that start in each community area in every hour of ``month``, beside a forecast.

    The forecast learns from the 48 weeks before the month. An area's own count for an hour of the week
    is small and mostly chance, so it is mixed with what the area's share of all trips and the whole
    city's rhythm lead to expect, which weighs as much as ``prior_trips`` trips. Areas are those that any
    earlier trip starts in. Trips without a readable start or area are left out, repeats count.

    Trips are read once and summed by area and hour; all that follows has one row per area and hour at most.
    """
    start = dates.local_seconds(dates.typed_timestamp("trip_start_timestamp"))
    hours = select_once(raw, numbers.typed_int("pickup_community_area").alias("pickup_area"), F.floor(start / HOUR).alias("hour"))
    hours = hours.where("pickup_area is not null and hour is not null").groupBy("pickup_area", "hour")
    hours = checkpointed(hours.agg(F.count("*").alias("trips")))

    begin = F.to_date(F.lit(f"{month}-01"))
    first, end = (F.unix_date(day).cast("long") * 24 for day in (begin, F.add_months(begin, 1)))
    earlier = hours.where(F.col("hour") < first)
    slot = F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")
    learnt = earlier.where(F.col("hour") >= first - WEEKS * WEEK_HOURS).select("pickup_area", slot, "trips")
    own = learnt.groupBy("pickup_area", "slot").agg(F.sum("trips").alias("own"))
    by_area = learnt.groupBy("pickup_area").agg(F.sum("trips").alias("of_area"))
    by_slot = learnt.groupBy("slot").agg(F.sum("trips").alias("of_slot"))
    by_slot = by_slot.withColumn("all_trips", F.sum("of_slot").over(Window.partitionBy()))  # 168 rows at most

    month_hours = F.explode(F.sequence(first, end - 1)).alias("hour")
    wanted = earlier.select("pickup_area").distinct().select("pickup_area", month_hours).withColumn("slot", F.pmod("hour", F.lit(WEEK_HOURS)))
    rated = (
        wanted.join(own, ["pickup_area", "slot"], "left")
        .join(by_area, "pickup_area", "left")
        .join(by_slot, "slot", "left")
        .fillna(0, ["own", "of_area", "of_slot"])
    )
    usual = F.col("of_area") * F.col("of_slot") / F.col("all_trips")
    expected = (F.col("own") + prior_trips) / (WEEKS * (1 + prior_trips / usual))
    return rated.join(hours, ["pickup_area", "hour"], "left").select(
        "pickup_area",
        dates.from_local_seconds(F.col("hour") * HOUR).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
        F.when(usual > 0, expected).otherwise(0.0).alias("expected_trips"),
    )
