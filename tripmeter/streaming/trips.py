"""Monthly cash totals kept current while trip CSV files arrive.

The state is one running sum per month (at most 13 keys), so it stays small however late rows
arrive and no watermark is needed. Each batch rewrites the whole current result table, which
makes a replayed batch harmless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmeter.operators import standard
from tripmeter.schema import RAW_TRIP_SCHEMA
from tripmeter.sources.trip_files import CSV_READ_OPTIONS
from tripmeter.streaming import ANY_AGE, small_state_session


def trip_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 16) -> DataFrame:
    """New headed trip CSV files in ``folder`` as a stream of raw records."""
    return (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .schema(RAW_TRIP_SCHEMA)
        .csv(folder)
    )


def running_monthly_totals(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per start month the sum of qualifying cash totals."""
    qualifying = standard.qualifying_trips(raw_stream)
    return (
        qualifying.select(standard.start_month().alias("month"), standard.total_number().alias("total"))
        .groupBy("month")
        .agg(F.sum("total").alias("total"))
    )


def start_monthly_cash_totals(
    spark: SparkSession,
    folder: str,
    result_path: str,
    checkpoint_path: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; each batch overwrites ``result_path`` with the current monthly totals.

    The stream has a session of its own, with the settings of ``spark`` but made for small state.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    writer = (
        running_monthly_totals(trip_file_stream(small_state_session(spark), folder, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return standard.sort_by_month(spark.read.parquet(result_path).select("month", "total"))
