"""Incremental ingest of the raw CSV feed as files arrive.

Each new feed file is read whole (feed files are small), cut into numbered lines and parsed like
a full load. Records and quarantined lines are written with dynamic partition overwrite keyed by
file name, so a replayed batch rewrites the same partitions instead of appending copies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmeter.plans import ingest
from tripmeter.streaming import ANY_AGE


def feed_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """New feed files in ``folder``, one row per file: ``file_name`` and ``text``."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(folder)
    )
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", r"\n\z", "").alias("text"),
    )


def _numbered_lines(files: DataFrame) -> DataFrame:
    return files.select("file_name", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def start_feed_ingest(
    spark: SparkSession,
    folder: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream into the typed trip table and the quarantine table."""

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_lines(_numbered_lines(batch), table_path, quarantine_path)

    writer = (
        feed_file_stream(spark, folder, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(load)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
