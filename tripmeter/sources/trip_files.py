"""Headed trip CSV files.

Trip files carry a header and the 20 trip fields. They are read with a fixed all-text schema
(never inferred: inference would read every file twice) and typed afterwards by expressions, so
that the raw text and the typed values come from one scan and the typing rules are exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.functions import dates, numbers
from tripmeter.sources import storage
from tripmeter.sources.paths import load
from tripmeter.schema import RAW_TRIP_SCHEMA, SOURCE_FILE, TRIP_FIELDS, TYPED_FIELD_TYPES
from pyspark.sql import types as T

START_MONTH = "start_month"

# Reader options for trip CSV: a header line, RFC-style doubled quotes, and values kept exactly
# as written (no trimming); an empty field reads as null. A header that doesn't name the 20 fields in
# order is an error, since its columns would land under wrong names.
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_trip_files(spark: SparkSession, paths, separator: str = ",") -> DataFrame:
    """Read headed trip CSV files (paths or globs) with all 20 fields as text, plus ``source_file``.

    A glob that matches no file fails with Spark's path-not-found error.
    """
    df = load(spark.read.schema(RAW_TRIP_SCHEMA), paths, "csv", sep=separator, **CSV_READ_OPTIONS)
    return df.select(*TRIP_FIELDS, F.col("_metadata.file_name").alias(SOURCE_FILE))


def scan_raw_trips(spark: SparkSession, paths) -> DataFrame:
    """The 20 raw text fields of every record, named by the header."""
    return read_raw_trip_files(spark, paths).select(*TRIP_FIELDS)


def typed_field(name: str) -> Column:
    """One raw trip field converted to its published type; values failing the type become null."""
    t = TYPED_FIELD_TYPES[name]
    if isinstance(t, T.IntegerType):
        return numbers.typed_int(name).alias(name)
    if isinstance(t, T.FloatType):
        return numbers.typed_float(name).alias(name)
    if isinstance(t, T.TimestampNTZType):
        return dates.typed_timestamp(name).alias(name)
    return F.col(name).alias(name)


def typed_trips(raw: DataFrame, keep=()) -> DataFrame:
    """Type the 20 raw fields of ``raw``; columns named in ``keep`` pass through first."""
    return raw.select(*keep, *[typed_field(n) for n in TRIP_FIELDS])


def read_typed_trip_files(spark: SparkSession, paths, separator: str = ",") -> DataFrame:
    """Trip CSV files with the published typed layout, plus ``source_file``."""
    return typed_trips(read_raw_trip_files(spark, paths, separator), keep=(SOURCE_FILE,))


def write_files_by_month(raw: DataFrame, folder: str, separator: str = ",") -> None:
    """Write raw trips as headed text files into ``<folder>/start_month=YYYY-MM``.

    Trips without a readable start go to ``start_month=unknown``. The months of an earlier run are all
    replaced, those without trips now included; a folder that holds anything else is refused. Spark cuts
    large months into several files of even size.
    A missing first field is written as ``""``, since a line of nothing but tabs would be skipped as blank.
    """
    spark = raw.sparkSession
    foreign = [name for name in storage.entries(spark, folder) if name[0] not in "._" and not name.startswith(f"{START_MONTH}=")]
    if foreign:
        raise FileExistsError(f"{folder} holds more than trips by month: {sorted(foreign)[:3]}")
    first, *others = TRIP_FIELDS
    month = F.date_format(dates.typed_timestamp("trip_start_timestamp"), "yyyy-MM")
    (
        raw.select(
            F.coalesce(month, F.lit("unknown")).alias(START_MONTH), F.coalesce(first, F.lit("")).alias(first), *others
        )
        .hint("rebalance", START_MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(START_MONTH)
        .options(sep=separator, **CSV_READ_OPTIONS)
        .csv(folder)
    )


def read_files_by_month(spark: SparkSession, folder: str, separator: str = ",") -> DataFrame:
    """``start_month`` and the 20 raw fields of the files that ``write_files_by_month`` wrote."""
    schema = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField(START_MONTH, T.StringType())])
    trips = spark.read.schema(schema).options(sep=separator, **CSV_READ_OPTIONS).csv(folder)
    return trips.select(START_MONTH, *TRIP_FIELDS)


def union_by_position(tables) -> DataFrame:
    """Stack tables by column position, keeping duplicates; names come from the first table."""
    return reduce(DataFrame.union, tables)


def union_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of many trip files stacked by position, named by the first file's header.

    All files after the first are one scan. With a scan for each, every task would report to the driver on
    all of them, so that these reports grow with the number of files times the number of tasks.
    """
    first, others = paths[:1], paths[1:]
    return union_by_position([scan_raw_trips(spark, part) for part in (first, others) if part])
