"""Jobs over the stored CSV feed lines ``trip_csv_lines`` (file_name, line_no, line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.operators import strict
from tripmeter.sources import feed, pointers
from tripmeter.sources.tables import read_table


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


def malformed_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.line_report(feed_lines(spark, tables_dir))


def recovered_feed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.recovered_trips(feed_lines(spark, tables_dir))


def strict_start_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.strict_start_violations(feed.wellformed_records(feed_lines(spark, tables_dir)))


def pointer_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored trip and feed files each pointer file names."""
    trip_names = read_table(spark, tables_dir, "taxi_trips").select(F.col("source_file").alias("file_name"))
    feed_names = feed_lines(spark, tables_dir).select("file_name")
    return pointers.pointer_matches(
        read_table(spark, tables_dir, "path_pointers"), trip_names.distinct(), feed_names.distinct()
    )
