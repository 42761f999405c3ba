"""Pointer files: small text files whose first line names a trip data set.

The first line is a path or glob relative to a data root. ``data/...`` names headed trip CSV
files; ``feed/...`` names raw feed files, which are read as well-formed records only. Later lines
are comments or stale paths and never count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.functions.globs import glob_regex_column
from tripmeter.schema import SOURCE_FILE, TRIP_FIELDS
from tripmeter.sources import feed, trip_files

_EDGE_SPACE = r"^\s+|\s+$"

TRIP_FOLDER = "data"
FEED_FOLDER = "feed"


def first_lines(pointer_lines: DataFrame) -> DataFrame:
    """``(pointer_file, path)``: each pointer file's first line, trimmed of white space.

    Input is a table of ``pointer_file, line_no, line``.
    """
    return pointer_lines.where(F.col("line_no") == 1).select(
        "pointer_file", F.regexp_replace("line", _EDGE_SPACE, "").alias("path")
    ).dropDuplicates(["pointer_file"])


def read_pointer_path(spark: SparkSession, pointer_path: str) -> str:
    """Read a pointer file and return its first line, trimmed."""
    row = (
        spark.read.text(pointer_path, wholetext=True)
        .select(F.regexp_replace(F.split("value", r"\r?\n", 2)[0], _EDGE_SPACE, "").alias("path"))
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"pointer file {pointer_path} is empty")
    return row["path"]


def read_pointed_trips(spark: SparkSession, data_root: str, path: str) -> DataFrame:
    """Typed trips of the files that ``path`` (relative to ``data_root``) names, with ``source_file``.

    A glob that matches no file is an error.
    """
    root = data_root.rstrip("/")
    if path.startswith(FEED_FOLDER + "/"):
        lines = feed.read_feed_lines(spark, f"{root}/{path}")
        records = feed.wellformed_records(lines).withColumnRenamed("file_name", SOURCE_FILE)
        return trip_files.typed_trips(records, keep=(SOURCE_FILE,))
    return trip_files.read_typed_trip_files(spark, f"{root}/{path}")


def scan_from_pointer(spark: SparkSession, data_root: str, pointer_path: str) -> DataFrame:
    """Read the trip data set that the pointer file's first line names."""
    return read_pointed_trips(spark, data_root, read_pointer_path(spark, pointer_path))


def pointer_matches(pointer_lines: DataFrame, trip_names: DataFrame, feed_names: DataFrame) -> DataFrame:
    """Which files each pointer names: ``pointer_file, path, file_name`` (null when none match).

    ``trip_names`` and ``feed_names`` hold one ``file_name`` column each; they are matched as
    ``data/<name>`` and ``feed/<name>``. Pointer files are few and do not grow with the data, so
    the pointer side is broadcast to the (distributed) list of file names.
    """
    candidates = (
        trip_names.select(F.concat(F.lit(TRIP_FOLDER + "/"), "file_name").alias("rel"), "file_name")
        .unionByName(
            feed_names.select(F.concat(F.lit(FEED_FOLDER + "/"), "file_name").alias("rel"), "file_name")
        )
        .distinct()
    )
    pointers = first_lines(pointer_lines).withColumn("pattern", glob_regex_column("path"))
    matched = candidates.join(
        F.broadcast(pointers), F.expr("rel rlike pattern"), "inner"
    ).select("pointer_file", "path", "file_name")
    unmatched = pointers.join(matched.select("pointer_file").distinct(), "pointer_file", "left_anti")
    return matched.unionByName(
        unmatched.select("pointer_file", "path", F.lit(None).cast("string").alias("file_name"))
    )


__all__ = [
    "first_lines",
    "read_pointer_path",
    "read_pointed_trips",
    "scan_from_pointer",
    "pointer_matches",
    "TRIP_FIELDS",
]
