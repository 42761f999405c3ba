"""The typed, default-filling rules of the monthly cash-totals job.

Records are read by the published typed layout. Each trip is reduced to five values: the start
month (January when the start is unreadable), seconds, miles and total (0 when unreadable; a NaN
distance stays NaN and fails the distance test) and the payment type (the text 'None' when
missing). A trip qualifies when seconds > 60, miles > 1.0 and the payment type *contains* 'Cash'.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers

PAYMENT = "Cash"
MILES = 1.0
SECONDS = 60
DEFAULT_MONTH = 1


def payment_label(c="payment_type"):
    """The payment type unchanged, or the text 'None' when it is missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("None"))


def clean_trips(typed: DataFrame, default_month: int = DEFAULT_MONTH) -> DataFrame:
    """Five values per typed trip: month, seconds, miles, total and payment, with defaults."""
    return typed.select(
        dates.month_or_default("trip_start_timestamp", default_month).alias("month"),
        F.coalesce(F.col("trip_seconds"), F.lit(0)).alias("seconds"),
        F.coalesce(F.col("trip_miles"), F.lit(0.0).cast("float")).alias("miles"),
        F.coalesce(F.col("trip_total"), F.lit(0.0).cast("float")).alias("total"),
        payment_label().alias("payment"),
    )


def qualifying_clean_trips(
    clean: DataFrame, payment: str = PAYMENT, miles: float = MILES, seconds: int = SECONDS
) -> DataFrame:
    return clean.where(
        (F.col("seconds") > F.lit(seconds))
        & numbers.above(F.col("miles"), float(miles))
        & F.col("payment").contains(payment)
    )


def month_amount_pairs(clean: DataFrame) -> DataFrame:
    """Only the month key and the amount of each qualifying trip."""
    return qualifying_clean_trips(clean).select("month", "total")


def sum_by_month(pairs: DataFrame) -> DataFrame:
    """Sum of ``total`` and number of rows per month key."""
    return pairs.groupBy("month").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("trips")
    )


def monthly_cash_totals_imputed(typed: DataFrame) -> DataFrame:
    """Per start month, the sum of totals of qualifying trips under the default-filling rules."""
    return (
        month_amount_pairs(clean_trips(typed)).groupBy("month").agg(F.sum("total").alias("total"))
    )


def take_rows(df: DataFrame, n: int = 12) -> DataFrame:
    """Any ``n`` rows, as a quick look."""
    return df.limit(n)


def month_or_default(typed_start: DataFrame, default: int = DEFAULT_MONTH) -> DataFrame:
    """Raw start text beside its typed month, or ``default`` when the start cannot be read."""
    return typed_start.select(
        "trip_start_timestamp",
        F.coalesce(F.month(dates.typed_timestamp("trip_start_timestamp")), F.lit(default)).alias("month"),
    )


def numeric_or_zero(raw: DataFrame) -> DataFrame:
    """Raw seconds, miles and total beside their typed values, with 0 for unreadable ones."""
    return raw.select(
        "trip_seconds",
        "trip_miles",
        "trip_total",
        numbers.int_or_zero("trip_seconds").alias("seconds"),
        numbers.double_or_zero("trip_miles").alias("miles"),
        numbers.double_or_zero("trip_total").alias("total"),
    )
