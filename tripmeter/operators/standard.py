"""The raw-text rules of the monthly cash-totals job.

Records are raw text. A number is the text trimmed of spaces and read as a decimal (NaN and
Infinity allowed), else null; seconds are truncated toward zero. A trip qualifies when its
payment type equals 'Cash' exactly, its miles exceed 1.0 (NaN exceeds every bound, as Spark
orders NaN above all numbers) and its truncated seconds exceed 60. The month is that of the start
date once the clock time is cut off; the year is ignored and unreadable starts give a null month.

Filters keep the payment test as a plain equality on the raw column, so Spark pushes it into the
file scan; the numeric tests run on the surviving rows only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers

PAYMENT = "Cash"
MILES = 1.0
SECONDS = 60


def seconds_number() -> Column:
    return numbers.truncated_int("trip_seconds")


def miles_number() -> Column:
    return numbers.lenient_double("trip_miles")


def total_number() -> Column:
    return numbers.lenient_double("trip_total")


def start_month() -> Column:
    return dates.month_of_text("trip_start_timestamp")


def duration_test(seconds: int = SECONDS) -> Column:
    return seconds_number() > F.lit(seconds)


def distance_test(miles: float = MILES) -> Column:
    return miles_number() > F.lit(float(miles))


def filter_duration(df: DataFrame, seconds: int = SECONDS) -> DataFrame:
    """Trips whose truncated seconds exceed ``seconds``; unreadable durations are dropped."""
    return df.where(duration_test(seconds))


def filter_distance(df: DataFrame, miles: float = MILES) -> DataFrame:
    """Trips whose miles exceed ``miles``; NaN passes, unreadable distances are dropped."""
    return df.where(distance_test(miles))


def filter_payment_equals(df: DataFrame, value: str = PAYMENT) -> DataFrame:
    """Trips whose payment type equals ``value`` character for character."""
    return df.where(F.col("payment_type") == F.lit(value))


def filter_payment_contains(df: DataFrame, value: str = PAYMENT) -> DataFrame:
    """Trips whose payment type contains ``value`` (case-sensitive)."""
    return df.where(F.col("payment_type").contains(value))


def qualifying_trips(
    df: DataFrame, payment: str = PAYMENT, miles: float = MILES, seconds: int = SECONDS
) -> DataFrame:
    """Trips passing the payment, distance and duration tests together."""
    return filter_duration(filter_distance(filter_payment_equals(df, payment), miles), seconds)


def coerce_trip_numbers(df: DataFrame) -> DataFrame:
    """Raw seconds, miles and total beside their numbers under the raw-text rules."""
    return df.select(
        "trip_seconds",
        "trip_miles",
        "trip_total",
        seconds_number().alias("seconds"),
        miles_number().alias("miles"),
        total_number().alias("total"),
    )


def _by_month(df: DataFrame) -> DataFrame:
    return df.select(start_month().alias("month"), total_number().alias("total"))


def sort_by_month(df: DataFrame) -> DataFrame:
    """Ascending month, the null month first."""
    return df.orderBy(F.col("month").asc_nulls_first())


def monthly_cash_totals(
    raw: DataFrame, payment: str = PAYMENT, miles: float = MILES, seconds: int = SECONDS
) -> DataFrame:
    """Per start month, the sum of totals of qualifying trips; rows in month order, null first.

    The aggregation has at most 13 groups, so the partial sums computed in each scan task make the
    shuffle negligible whatever the data volume or key skew.
    """
    totals = (
        _by_month(qualifying_trips(raw, payment, miles, seconds))
        .groupBy("month")
        .agg(F.sum("total").alias("total"))
    )
    return sort_by_month(totals)


def first_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` monthly rows in month order (null first), as a top-k."""
    return sort_by_month(monthly).limit(n)


def year_month_cash_totals(raw: DataFrame) -> DataFrame:
    """Qualifying totals keyed by (year, month) of the start date; rows ascending, nulls first."""
    start = F.col("trip_start_timestamp")
    return (
        qualifying_trips(raw)
        .select(
            dates.year_of_text(start).alias("year"),
            dates.month_of_text(start).alias("month"),
            total_number().alias("total"),
        )
        .groupBy("year", "month")
        .agg(F.sum("total").alias("total"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def monthly_cash_totals_named(raw: DataFrame, year: int = 2016) -> DataFrame:
    """Qualifying totals keyed by an English month name made from the start text."""
    label = dates.month_label(dates.year_month_key("trip_start_timestamp"), year)
    return (
        qualifying_trips(raw)
        .select(label.alias("month"), total_number().alias("total"))
        .groupBy("month")
        .agg(F.sum("total").alias("total"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def monthly_totals_by_payment_type(raw: DataFrame) -> DataFrame:
    """Distance and duration filter only; totals and trip counts per (month, payment type)."""
    passing = filter_duration(filter_distance(raw))
    return (
        passing.select(start_month().alias("month"), "payment_type", total_number().alias("total"))
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total").alias("total"))
    )


def monthly_cash_trip_stats(raw: DataFrame) -> DataFrame:
    """Per month: qualifying trips, their total, and mean amount, distance and duration."""
    return (
        qualifying_trips(raw)
        .select(
            start_month().alias("month"),
            total_number().alias("total"),
            miles_number().alias("miles"),
            seconds_number().alias("seconds"),
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total").alias("total"),
            F.avg("total").alias("avg_total"),
            F.avg("miles").alias("avg_miles"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )


def monthly_cash_totals_dedup(raw: DataFrame, columns=None) -> DataFrame:
    """The monthly totals after keeping one row of each group of identical rows.

    Identical rows qualify alike, so the qualifying filter runs before the de-duplication and only
    qualifying rows are shuffled; the de-duplication aggregates map-side first, so even a row
    copied millions of times crosses the network once per task.
    """
    cols = columns or raw.columns
    unique = qualifying_trips(raw).dropDuplicates(cols)
    return sort_by_month(_by_month(unique).groupBy("month").agg(F.sum("total").alias("total")))


def top_taxis_by_cash_total(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxis with the largest qualifying cash totals, ranked 1..k.

    Totals per taxi are aggregated map-side first (one taxi holds a large share of trips); the
    ranking is a top-k, so only ``k`` rows per task reach the final sort.
    """
    per_taxi = (
        qualifying_trips(raw)
        .where(F.col("taxi_id").isNotNull())
        .select("taxi_id", total_number().alias("total"))
        .groupBy("taxi_id")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("trips"))
    )
    order = [F.col("total").desc_nulls_last(), F.col("taxi_id").asc()]
    top = per_taxi.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "taxi_id", "total", "trips")


def company_monthly_cash_totals(raw: DataFrame) -> DataFrame:
    """Qualifying totals and trip counts per (company, month)."""
    return (
        qualifying_trips(raw)
        .select("company", start_month().alias("month"), total_number().alias("total"))
        .groupBy("company", "month")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("trips"))
    )


def threshold_sensitivity(
    raw: DataFrame, miles_bounds=(0.0, 1.0, 2.0, 5.0), seconds_bounds=(0, 60, 300)
) -> DataFrame:
    """Monthly cash totals for every pair of distance and duration bounds, in one scan.

    Each cash trip is tagged with the bound pairs it passes (a short fixed array), then the
    per-(pair, month) sums are aggregated map-side; the data is read once, not once per pair.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(float(m)).alias("miles_bound"), F.lit(int(s)).alias("seconds_bound"))
            for m in miles_bounds
            for s in seconds_bounds
        ]
    )
    cash = filter_payment_equals(raw).select(
        start_month().alias("month"),
        total_number().alias("total"),
        miles_number().alias("miles"),
        seconds_number().alias("seconds"),
    )
    passed = F.filter(
        pairs, lambda p: (F.col("miles") > p["miles_bound"]) & (F.col("seconds") > p["seconds_bound"])
    )
    tagged = cash.where(F.col("seconds").isNotNull() & F.col("miles").isNotNull()).select(
        "month", "total", F.explode(passed).alias("pair")
    )
    return (
        tagged.groupBy(
            F.col("pair.miles_bound").alias("miles_bound"),
            F.col("pair.seconds_bound").alias("seconds_bound"),
            "month",
        )
        .agg(F.sum("total").alias("total"))
        .orderBy("miles_bound", "seconds_bound", F.col("month").asc_nulls_first())
    )


def approx_trip_total_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, exact trip count and approximate p50/p90/p99 of qualifying trip totals.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1/accuracy), so
    the memory per month does not grow with the number of trips.
    """
    amounts = (
        qualifying_trips(raw)
        .select(start_month().alias("month"), total_number().alias("total"))
        .where(F.col("total").isNotNull())
    )
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "month", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_taxis_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, the approximate number of distinct taxis among qualifying trips (HyperLogLog++)."""
    return (
        qualifying_trips(raw)
        .where(F.col("taxi_id").isNotNull())
        .select(start_month().alias("month"), "taxi_id")
        .groupBy("month")
        .agg(F.approx_count_distinct("taxi_id", rsd).alias("taxis"))
    )


def sampled_monthly_cash_totals(raw: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate monthly cash totals from a Bernoulli sample of records, scaled up by 1/fraction.

    ``sampled_trips`` is the number of sampled qualifying trips behind each estimate.
    """
    sample = qualifying_trips(raw).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sort_by_month(
        _by_month(sample)
        .groupBy("month")
        .agg(
            (F.sum("total") / F.lit(fraction)).alias("total"),
            F.count(F.lit(1)).alias("sampled_trips"),
        )
    )


def normalized_cash_totals(raw: DataFrame, miles: float = MILES, seconds: int = SECONDS) -> DataFrame:
    """Monthly cash totals when near-variants of 'Cash' count too, beside the exact-match totals.

    A payment type counts when, trimmed of white space (no-break space included) and lower-cased,
    it is 'cash'. ``exact_total`` is the flagship total (exact 'Cash' only; null when the month has
    no exact match or only missing totals), ``normalized_total`` adds the variants, and
    ``variant_trips`` counts the qualifying trips that only the normalized test accepts.
    """
    normalized = F.lower(F.regexp_replace("payment_type", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    exact = F.col("payment_type") == F.lit(PAYMENT)
    trips = filter_duration(filter_distance(raw, miles), seconds).where(normalized == F.lit("cash"))
    return sort_by_month(
        trips.select(start_month().alias("month"), total_number().alias("total"), exact.alias("exact"))
        .groupBy("month")
        .agg(
            F.sum(F.when(F.col("exact"), F.col("total"))).alias("exact_total"),
            F.sum("total").alias("normalized_total"),
            F.count_if(~F.col("exact")).alias("variant_trips"),
        )
    )
