"""What the fleet does over time, and deliveries that miss trips or bill a journey twice.

Records equal in all 20 fields are one trip, whatever file they came in. One taxi makes a tenth of all
trips, so trips are first summed by taxi and moment; a taxi then has at most one row for each moment of
the time span, however many trips it makes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers
from tripmeter.functions.once import select_once
from tripmeter.operators import standard
from tripmeter.schema import TRIP_FIELDS

QUARTER_HOUR = 900


def _trips(raw: DataFrame, *columns: Column) -> DataFrame:
    """One row per different trip, with ``columns``."""
    record = F.unhex(F.sha2(F.to_json(F.struct(*TRIP_FIELDS)), 256))
    return select_once(raw, record.alias("record"), *columns).distinct()


def _start() -> Column:
    return dates.local_seconds(dates.typed_timestamp("trip_start_timestamp")).alias("start")


def _end() -> Column:
    return dates.local_seconds(dates.typed_timestamp("trip_end_timestamp")).alias("end")


def busy_taxis(raw: DataFrame) -> DataFrame:
    """Number of taxis with a passenger, from each quarter hour at which it changes until the next.

    A trip makes its taxi busy from the quarter hour of its start to that of its end, both included.
    Trips without a taxi, a readable start or end, or that end before they start, are left out. Each
    taxi's trips are cut to the time that earlier ones leave free, so that adding them up counts a taxi
    once. The running total passes over one row per quarter hour of the time span at most.
    """
    rides = select_once(raw, F.col("taxi_id"), _start(), _end()).where("taxi_id is not null and end >= start")
    quarter = lambda name: F.floor(F.col(name) / QUARTER_HOUR)
    busy = rides.groupBy("taxi_id", quarter("start").alias("first")).agg((F.max(quarter("end")) + 1).alias("free"))
    before = Window.partitionBy("taxi_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    added = busy.withColumn("first", F.greatest("first", F.max("free").over(before))).where("free > first")
    steps = F.array(
        F.struct(F.col("first").alias("quarter"), F.lit(1).alias("step")),
        F.struct(F.col("free").alias("quarter"), F.lit(-1).alias("step")),
    )
    changes = added.select(F.inline(steps)).groupBy("quarter").agg(F.sum("step").alias("step")).where("step <> 0")
    return changes.select(
        dates.from_local_seconds(F.col("quarter") * QUARTER_HOUR).alias("quarter_hour"),
        F.sum("step").over(Window.orderBy("quarter")).alias("busy_taxis"),
    )


def waits_after_dropoff(raw: DataFrame, gap_hours: int = 8) -> DataFrame:
    """Per drop-off area, how long taxis wait for their next trip.

    A wait runs from a trip's end to the next start among the other trips of its taxi. After more than
    ``gap_hours``, or without a later start, the taxi had gone off duty: such trips count in ``trips``,
    not in ``followed`` or ``median_wait_minutes``. The trips left out are those of ``busy_taxis``.
    """
    area = numbers.typed_int("dropoff_community_area").alias("dropoff_area")
    trips = _trips(raw, F.col("taxi_id"), _start(), _end(), area)
    trips = trips.where("taxi_id is not null and end >= start")
    rides = trips.groupBy("taxi_id", "start", "end", "dropoff_area").agg(F.count("*").alias("n"))

    moments = F.array(
        F.struct(F.col("start").alias("at"), F.col("n").alias("starts")),
        F.struct(F.col("end").alias("at"), F.lit(0).cast("long").alias("starts")),
    )
    moments = rides.select("taxi_id", F.inline(moments)).groupBy("taxi_id", "at").agg(F.sum("starts").alias("starts"))
    # Latest first, since Spark keeps a running least only from the first row on.
    later = Window.partitionBy("taxi_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.min(F.when(F.col("starts") > 0, F.col("at"))).over(later)
    moments = moments.select("taxi_id", F.col("at").alias("end"), "starts", next_start.alias("next_start"))

    own = (F.col("start") == F.col("end")).cast("int")
    wait = F.when(F.col("starts") > own, 0).otherwise(F.col("next_start") - F.col("end"))
    waits = rides.join(moments, ["taxi_id", "end"]).withColumn("wait", F.when(wait <= gap_hours * 3600, wait))

    # An area has one row per length of wait, so ranking them by running counts stays small.
    counts = waits.groupBy("dropoff_area", "wait").agg(F.sum("n").alias("n"))
    followed = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy("dropoff_area")
    upto = whole.orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select("*", F.sum(followed).over(upto).alias("last"), F.sum(followed).over(whole).alias("size"))
    lower = F.min(F.when(F.col("last") * 2 >= F.col("size"), F.col("wait")))
    upper = F.min(F.when(F.col("last") * 2 > F.col("size"), F.col("wait")))
    return placed.groupBy("dropoff_area").agg(
        F.sum("n").alias("trips"), F.max("size").alias("followed"), ((lower + upper) / 120).alias("median_wait_minutes")
    )


def missing_trip_days(raw: DataFrame, year: int = 2016, least_share: float = 0.5) -> DataFrame:
    """Every day of ``year`` with its trips, and whether these are too few for the day to be complete.

    ``usual_trips`` is the median over the same weekday in the four weeks before and after, within the
    year. A day is ``incomplete`` below ``least_share`` of that. Trips count for the day of their start.
    """
    day = dates.typed_timestamp("trip_start_timestamp").cast("date").alias("day")
    counts = _trips(raw, day).where(F.year("day") == year).groupBy("day").agg(F.count("*").alias("trips"))
    first, last = (F.make_date(F.lit(year), F.lit(month), F.lit(date)) for month, date in ((1, 1), (12, 31)))
    calendar = raw.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    days = calendar.join(counts, "day", "left").select("day", F.coalesce("trips", F.lit(0)).alias("trips"))
    # The calendar has 366 rows at most.
    near = F.array(*[F.lag("trips", 7 * weeks).over(Window.orderBy("day")) for weeks in (-4, -3, -2, -1, 1, 2, 3, 4)])
    found = days.withColumn("near", F.array_sort(F.array_compact(near))).withColumn("size", F.size("near"))
    middle = F.expr("(near[cast((size - 1) div 2 as int)] + near[cast(size div 2 as int)]) / 2")
    return found.select("day", "trips", middle.alias("usual_trips")).withColumn(
        "incomplete", F.col("trips") < least_share * F.col("usual_trips")
    )


def rebilled_trips(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Journeys that were delivered again with small differences, such as a corrected total.

    Trips of one taxi with the same seconds and miles are versions of one journey while each starts at
    most ``minutes`` after the one before. ``cash_excess`` is what the monthly cash totals count too
    much if only the dearest version holds. Trips without a taxi, a readable start, or seconds and
    finite miles above zero are left out.
    """
    total = standard.total_number()
    counted = (F.col("payment_type") == standard.PAYMENT) & standard.distance_test() & standard.duration_test()
    finite = ~F.isnan(total) & (F.abs(total) < F.lit(float("inf")))
    trips = _trips(
        raw,
        F.col("taxi_id"),
        standard.seconds_number().alias("seconds"),
        standard.miles_number().alias("miles"),
        _start(),
        F.when(counted & finite, total).alias("cash"),
    ).where("taxi_id is not null and start is not null and seconds > 0 and miles > 0 and miles < double('infinity')")
    key = ["taxi_id", "seconds", "miles"]
    sums = [F.count("cash").alias("billed"), F.sum("cash").alias("cash"), F.max("cash").alias("dearest")]
    moments = trips.groupBy(*key, "start").agg(F.count("*").alias("versions"), *sums)

    in_order = Window.partitionBy(*key).orderBy("start")
    opens = F.col("start") - F.lag("start").over(in_order) > minutes * 60
    journeys = moments.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
    journeys = journeys.withColumn("journey", F.sum("opens").over(in_order)).groupBy(*key, "journey")
    found = journeys.agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.sum("versions").alias("versions"),
        F.when(F.sum("billed") > 1, F.sum("cash") - F.max("dearest")).otherwise(0.0).alias("cash_excess"),
    )
    first, last = (dates.from_local_seconds(name).alias(f"{name}_start") for name in ("first", "last"))
    return found.where("versions > 1").select(*key, first, last, "versions", "cash_excess")
