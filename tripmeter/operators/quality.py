"""Data-quality checks on raw trip records: type failures, repeated rows, payment spellings,
late deliveries and totals that do not add up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers
from tripmeter.functions.membership import may_match
from tripmeter.schema import SOURCE_FILE

# The five fields the monthly job reads, with the typed reading each must survive.
_CHECKED_FIELDS = [
    ("start_errors", "trip_start_timestamp", dates.typed_timestamp),
    ("end_errors", "trip_end_timestamp", dates.typed_timestamp),
    ("seconds_errors", "trip_seconds", numbers.typed_int),
    ("miles_errors", "trip_miles", numbers.typed_float),
    ("total_errors", "trip_total", numbers.typed_float),
]
ERROR_COLUMNS = [name for name, _, _ in _CHECKED_FIELDS]

# White space at either end, no-break space included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _error_flags():
    return [reader(field).isNull().cast("long").alias(name) for name, field, reader in _CHECKED_FIELDS]


def parse_error_counts(raw: DataFrame) -> DataFrame:
    """One row: per checked field the number of values that fail their type, and their sum."""
    flags = raw.select(*_error_flags())
    sums = [F.sum(c).alias(c) for c in ERROR_COLUMNS]
    out = flags.agg(*sums).select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ERROR_COLUMNS])
    return out.select("*", sum(F.col(c) for c in ERROR_COLUMNS).alias("all_errors"))


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, null equal to null), with their count.

    Hashes are counted first. Only rows whose hash may occur again are shuffled whole and compared.
    """
    cols = raw.columns
    hashes = raw.select(F.xxhash64(*cols).alias("hash")).groupBy("hash").count().where("count > 1")
    candidates = may_match(raw, F.xxhash64(*cols), hashes.select("hash"))
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def data_quality_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: rows, repeated rows and the five type-failure counts.

    Rows count as repeated when their digests over all columns agree. Equal rows are first collapsed
    with their count (map-side, so a row copied many times costs little), then the per-file totals are
    summed; only digests and error flags are shuffled, and no file is gathered in one place.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256)).alias("digest")
    flagged = raw.select(SOURCE_FILE, digest, *_error_flags())
    weighted = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("n"))
    return weighted.groupBy(SOURCE_FILE).agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ERROR_COLUMNS],
    )


def normalized_payment(c="payment_type"):
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def payment_type_profile(raw: DataFrame) -> DataFrame:
    """Every exact payment type spelling, its row count and its trimmed lower-case form."""
    return (
        raw.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("payment_type", "trips", normalized_payment().alias("normalized"))
    )


def payment_labels(raw: DataFrame) -> DataFrame:
    """Every payment type value (null included) with its label and row count."""
    return (
        raw.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("payment_type", F.coalesce("payment_type", F.lit("None")).alias("payment"), "trips")
    )


def late_delivered_trips(raw: DataFrame) -> DataFrame:
    """Per trip file: trips starting before, after or outside the month its name covers.

    A file named ``trips_YYYY_MM_NNNN.csv`` covers month YYYY-MM.
    """
    year = F.regexp_extract(SOURCE_FILE, r"_(\d{4})_(\d{2})_", 1).try_cast("int")
    month = F.regexp_extract(SOURCE_FILE, r"_(\d{4})_(\d{2})_", 2).try_cast("int")
    first_day = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    start = dates.typed_timestamp("trip_start_timestamp")
    per_row = raw.select(
        SOURCE_FILE,
        month.alias("file_month"),
        start.alias("start"),
        first_day.alias("first_day"),
        F.add_months(first_day, 1).cast("timestamp_ntz").alias("next_first_day"),
    )
    return per_row.groupBy(SOURCE_FILE, "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("start") < F.col("first_day")).alias("late_trips"),
        F.count_if(F.col("start") >= F.col("next_first_day")).alias("future_trips"),
        F.count_if(F.col("start").isNull()).alias("unknown_start"),
    )


def trip_total_mismatch(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Trips whose total differs from fare + tips + tolls + extras by more than ``tolerance``."""
    amounts = {c: numbers.lenient_double(c) for c in ["fare", "tips", "tolls", "extras", "trip_total"]}
    parts = amounts["fare"] + amounts["tips"] + amounts["tolls"] + amounts["extras"]
    rows = raw.select(
        SOURCE_FILE,
        "taxi_id",
        "trip_start_timestamp",
        "trip_total",
        amounts["trip_total"].alias("total_number"),
        parts.alias("parts_sum"),
    ).where(F.col("total_number").isNotNull() & F.col("parts_sum").isNotNull())
    diff = F.col("total_number") - F.col("parts_sum")
    return rows.where(F.abs(diff) > F.lit(tolerance)).select(
        SOURCE_FILE,
        "taxi_id",
        "trip_start_timestamp",
        "trip_total",
        F.round("parts_sum", 2).alias("parts_sum"),
        F.round(diff, 2).alias("difference"),
    )
