"""Jobs over the stored raw trip table ``taxi_trips`` (20 text fields and ``source_file``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.functions import dates
from tripmeter.operators import fleet, forecasts, imputed, quality, standard, strict, travel
from tripmeter.schema import SOURCE_FILE
from tripmeter.sources import pointers, trip_files
from tripmeter.sources.tables import read_table
from tripmeter.functions.globs import glob_regex_column


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def typed_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_files.typed_trips(raw_trips(spark, tables_dir), keep=(SOURCE_FILE,))


def _distinct_starts(spark, tables_dir) -> DataFrame:
    return (
        raw_trips(spark, tables_dir)
        .select("trip_start_timestamp")
        .where(F.col("trip_start_timestamp").isNotNull())
        .distinct()
    )


# Raw-text rules --------------------------------------------------------------------------------


def monthly_cash_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.monthly_cash_totals(raw_trips(spark, tables_dir))


def sort_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.sort_by_month(monthly_cash_totals(spark, tables_dir))


def first_months(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    return standard.first_months(monthly_cash_totals(spark, tables_dir), n)


def coerce_trip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.coerce_trip_numbers(raw_trips(spark, tables_dir))


def filter_duration(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    return standard.filter_duration(raw_trips(spark, tables_dir), seconds)


def filter_distance(spark: SparkSession, tables_dir: str, miles: float = 1.0) -> DataFrame:
    return standard.filter_distance(raw_trips(spark, tables_dir), miles)


def filter_payment_equals(spark: SparkSession, tables_dir: str, value: str = "Cash") -> DataFrame:
    return standard.filter_payment_equals(raw_trips(spark, tables_dir), value)


def filter_payment_contains(spark: SparkSession, tables_dir: str, value: str = "Cash") -> DataFrame:
    return standard.filter_payment_contains(raw_trips(spark, tables_dir), value)


def qualifying_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.qualifying_trips(raw_trips(spark, tables_dir))


def strip_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_starts(spark, tables_dir).select(
        "trip_start_timestamp", dates.strip_time("trip_start_timestamp").alias("date_text")
    )


def month_of_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_starts(spark, tables_dir).select(
        "trip_start_timestamp", dates.month_of_text("trip_start_timestamp").alias("month")
    )


def year_month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_starts(spark, tables_dir).select(
        "trip_start_timestamp", dates.year_month_key("trip_start_timestamp").alias("key")
    )


def month_label(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    keys = _distinct_starts(spark, tables_dir).select(
        dates.year_month_key("trip_start_timestamp").alias("key")
    ).distinct()
    return keys.select("key", dates.month_label("key", year).alias("label"))


def monthly_cash_totals_named(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    return standard.monthly_cash_totals_named(raw_trips(spark, tables_dir), year)


def year_month_cash_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.year_month_cash_totals(raw_trips(spark, tables_dir))


def monthly_totals_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.monthly_totals_by_payment_type(raw_trips(spark, tables_dir))


def monthly_cash_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.monthly_cash_trip_stats(raw_trips(spark, tables_dir))


def monthly_cash_totals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.monthly_cash_totals_dedup(raw_trips(spark, tables_dir))


def top_taxis_by_cash_total(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return standard.top_taxis_by_cash_total(raw_trips(spark, tables_dir), k)


def company_monthly_cash_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.company_monthly_cash_totals(raw_trips(spark, tables_dir))


def threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.threshold_sensitivity(raw_trips(spark, tables_dir))


def approx_trip_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.approx_trip_total_quantiles(raw_trips(spark, tables_dir))


def approx_distinct_taxis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.approx_distinct_taxis_by_month(raw_trips(spark, tables_dir))


def sampled_monthly_cash_totals(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    return standard.sampled_monthly_cash_totals(raw_trips(spark, tables_dir), fraction)


def normalized_cash_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.normalized_cash_totals(raw_trips(spark, tables_dir))


def count_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_trips(spark, tables_dir).agg(F.count(F.lit(1)).alias("trips"))


# Areas, shifts and fares -----------------------------------------------------------------------


def area_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel.area_trip_flows(raw_trips(spark, tables_dir))


def taxi_shifts(spark: SparkSession, tables_dir: str, gap_hours: int = 8) -> DataFrame:
    return travel.taxi_shifts(raw_trips(spark, tables_dir), gap_hours)


def expected_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel.expected_fares(raw_trips(spark, tables_dir))


def busy_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.busy_taxis(raw_trips(spark, tables_dir))


def waits_after_dropoff(spark: SparkSession, tables_dir: str, gap_hours: int = 8) -> DataFrame:
    return fleet.waits_after_dropoff(raw_trips(spark, tables_dir), gap_hours)


def pickup_forecast(spark: SparkSession, tables_dir: str, month: str = "2016-12") -> DataFrame:
    return forecasts.pickup_forecast(raw_trips(spark, tables_dir), month)


# Data quality ----------------------------------------------------------------------------------


def parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_error_counts(raw_trips(spark, tables_dir))


def data_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_by_file(raw_trips(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(raw_trips(spark, tables_dir))


def payment_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payment_type_profile(raw_trips(spark, tables_dir))


def payment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payment_labels(raw_trips(spark, tables_dir))


def late_delivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_delivered_trips(raw_trips(spark, tables_dir))


def trip_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_total_mismatch(raw_trips(spark, tables_dir))


def missing_trip_days(spark: SparkSession, tables_dir: str, year: int = 2016, least_share: float = 0.5) -> DataFrame:
    return fleet.missing_trip_days(raw_trips(spark, tables_dir), year, least_share)


def rebilled_trips(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    return fleet.rebilled_trips(raw_trips(spark, tables_dir), minutes)


# Typed, default-filling rules ------------------------------------------------------------------


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed.clean_trips(typed_trip_table(spark, tables_dir))


def month_or_default(spark: SparkSession, tables_dir: str, default: int = 1) -> DataFrame:
    return imputed.month_or_default(raw_trips(spark, tables_dir), default)


def month_of_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    starts = _distinct_starts(spark, tables_dir).select(
        dates.typed_timestamp("trip_start_timestamp").alias("trip_start_timestamp")
    )
    return (
        starts.where(F.col("trip_start_timestamp").isNotNull())
        .distinct()
        .select("trip_start_timestamp", F.month("trip_start_timestamp").alias("month"))
    )


def numeric_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed.numeric_or_zero(raw_trips(spark, tables_dir))


def month_amount_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed.month_amount_pairs(clean_trips(spark, tables_dir))


def sum_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed.sum_by_month(clean_trips(spark, tables_dir))


def pointed_trip_table(spark: SparkSession, tables_dir: str, pointer_file: str = "dataPath.txt") -> DataFrame:
    """Stored raw trips whose file the pointer's first line names (``data/<source_file>``).

    The pattern of the pointer's one line is tested on distinct file names only, never on every trip.
    """
    lines = read_table(spark, tables_dir, "path_pointers").where(F.col("pointer_file") == pointer_file)
    pattern = pointers.first_lines(lines).select(glob_regex_column("path").alias("pattern"))
    trips = raw_trips(spark, tables_dir)
    names = trips.select(SOURCE_FILE).distinct()
    path = F.concat(F.lit(pointers.TRIP_FOLDER + "/"), names[SOURCE_FILE])
    named = names.join(F.broadcast(pattern), F.regexp_like(path, F.col("pattern")), "left_semi")
    return trips.join(named, SOURCE_FILE, "left_semi")


def monthly_cash_totals_imputed(spark: SparkSession, tables_dir: str, pointer_file: str = "dataPath.txt") -> DataFrame:
    raw = pointed_trip_table(spark, tables_dir, pointer_file)
    return imputed.monthly_cash_totals_imputed(trip_files.typed_trips(raw))


def take_rows(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    return imputed.take_rows(monthly_cash_totals_imputed(spark, tables_dir), n)


def profile_reconciliation(spark: SparkSession, tables_dir: str, pointer_file: str = "dataPath.txt") -> DataFrame:
    """Monthly totals under the raw-text rules beside those under the default-filling rules.

    Both sides have at most 13 rows, so the comparison join is negligible.
    """
    std = monthly_cash_totals(spark, tables_dir).select("month", F.col("total").alias("standard_total"))
    imp = monthly_cash_totals_imputed(spark, tables_dir, pointer_file).select(
        "month", F.col("total").alias("imputed_total")
    )
    joined = std.join(imp, std["month"].eqNullSafe(imp["month"]), "full_outer")
    return joined.select(
        F.coalesce(std["month"], imp["month"]).alias("month"),
        "standard_total",
        "imputed_total",
        (F.col("imputed_total") - F.col("standard_total")).alias("difference"),
    ).orderBy(F.col("month").asc_nulls_first())


# Strict rules over stored records ---------------------------------------------------------------


def file_month_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    subtotals = strict.file_month_subtotals(raw_trips(spark, tables_dir), file_col=SOURCE_FILE)
    return subtotals.select(SOURCE_FILE, "month", "total")


def merge_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.merge_subtotals(file_month_subtotals(spark, tables_dir))


def fill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.fill_months(spark, merge_subtotals(spark, tables_dir))


def require_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.require_start_timestamps(raw_trips(spark, tables_dir))
