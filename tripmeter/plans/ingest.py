"""Loading delivered files into stored tables, where reloading a file replaces its rows.

Tables are Parquet data sets partitioned by the delivered file's name and written with dynamic
partition overwrite: a load rewrites exactly the partitions of the files it carries, so loading
the same files twice, or in any grouping, leaves the same table, and other files are untouched.
Every loaded file also writes one row with nothing but its name, which readers leave out; without it,
a corrected file that has no rows any more would keep its old ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.schema import SOURCE_FILE, TRIP_FIELDS, TRIP_HEADER
from tripmeter.sources import feed, trip_files
from tripmeter.sources.paths import load
from tripmeter.functions import csvline


LOADED = "loaded"


def replace_files(df: DataFrame, files: DataFrame, table_path: str, file_col: str) -> None:
    """Write ``df`` into ``table_path``, replacing all rows of the files named in ``files``."""
    marks = files.select(F.col(file_col), F.lit(True).alias(LOADED)).distinct()
    (
        df.withColumn(LOADED, F.lit(False))
        .unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(file_col)
        .parquet(table_path)
    )


def load_trip_files(spark: SparkSession, paths, table_path: str) -> None:
    """Load headed trip CSV files into the typed trip table, replacing those files' rows."""
    lines = load(spark.read, paths, "text")
    files = lines.select(F.col("_metadata.file_name").alias(SOURCE_FILE))
    replace_files(trip_files.read_typed_trip_files(spark, paths), files, table_path, SOURCE_FILE)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed trip table: ``source_file`` and the 20 typed fields."""
    return spark.read.parquet(table_path).where(~F.col(LOADED)).select(SOURCE_FILE, *TRIP_FIELDS)


def bad_headers(lines: DataFrame) -> DataFrame:
    """First lines that do not name the 20 trip fields in order (a trailing CR ignored)."""
    header_ok = csvline.without_carriage_return("line") == F.lit(TRIP_HEADER)
    return lines.where((F.col("line_no") == 1) & ~header_ok).select("file_name", "line_no", "line")


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse feed lines; write typed records and quarantined lines, replacing those files' rows.

    A record is a data line with exactly 20 CSV fields; every other non-blank data line goes to
    quarantine. A file whose header doesn't name the 20 fields in order can't be read by position:
    none of its records are loaded, and its header line alone goes to quarantine.
    """
    rejected = bad_headers(lines)
    readable = lines.join(rejected.select("file_name"), "file_name", "left_anti")
    records = trip_files.typed_trips(feed.wellformed_records(readable), keep=("file_name", "line_no"))
    quarantine = feed.quarantined_lines(readable).unionByName(rejected)
    files = lines.where("line_no = 1")
    replace_files(records, files, table_path, "file_name")
    replace_files(quarantine, files, quarantine_path, "file_name")


def ingest_feed(spark: SparkSession, feed_paths, table_path: str, quarantine_path: str) -> None:
    """Load raw feed files into the typed trip table and the quarantine table."""
    ingest_lines(feed.read_feed_lines(spark, feed_paths), table_path, quarantine_path)


def read_feed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed feed table: ``file_name``, ``line_no`` and the 20 typed fields."""
    return spark.read.parquet(table_path).where(~F.col(LOADED)).select("file_name", "line_no", *TRIP_FIELDS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).where(~F.col(LOADED)).select("file_name", "line_no", "line")
