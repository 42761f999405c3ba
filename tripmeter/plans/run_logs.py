"""Jobs over the stored run-log table ``run_logs`` (file_name, content, file_mtime)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.functions import logs
from tripmeter.operators import run_comparisons, run_stats
from tripmeter.sources import run_logs as run_log_source
from tripmeter.sources.tables import read_table


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_logs").select(
        F.col("file_name").alias("file"), "content"
    )


def run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log_source.run_log_table(log_files(spark, tables_dir))


def extract_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_files(spark, tables_dir).select("file", logs.cores("content").alias("cores"))


def extract_driver_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_files(spark, tables_dir).select("file", logs.driver_memory("content").alias("driver_memory"))


def extract_total_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_files(spark, tables_dir).select("file", logs.total_seconds("content").alias("total_seconds"))


def run_timing_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.run_timing_breakdown(log_files(spark, tables_dir))


def run_log_config_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.run_log_config_pairs(log_files(spark, tables_dir))


def run_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.run_log_validation(log_files(spark, tables_dir))


def config_sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.config_sweep_summary(run_table(spark, tables_dir))


def core_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.core_speedup(config_sweep_summary(spark, tables_dir))


def sweep_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.sweep_grid_counts(spark, run_table(spark, tables_dir))


def slow_run_outliers(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    return run_stats.slow_run_outliers(run_table(spark, tables_dir), factor)


def run_time_by_file_delay(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    files = read_table(spark, tables_dir, "run_logs")
    runs = run_log_source.run_log_table(files, file_col="file_name", keep=("file_mtime",))
    return run_stats.run_time_by_file_delay(runs, factor)


def run_time_by_host(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    host = logs.first_config_value("content", "spark.driver.host").alias("host")
    runs = run_log_source.run_log_table(log_files(spark, tables_dir), keep=(host,))
    return run_stats.run_time_by_host(runs, factor)


def run_time_changes(spark: SparkSession, tables_dir: str, days: int = 14, factor: float = 1.1) -> DataFrame:
    return run_comparisons.run_time_changes(run_table(spark, tables_dir), days, factor)


def setting_comparisons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_comparisons.setting_comparisons(run_table(spark, tables_dir))


def store_run_logs(logs_df: DataFrame, runs_path: str, quarantine_path: str) -> None:
    """Write usable runs to a new run table, and other logs' names with the reason to a new quarantine table."""
    rejected = run_stats.run_log_validation(logs_df)
    runs = run_stats.timed_runs(run_log_source.run_log_table(logs_df.where(~logs.is_blank("content"))))
    rejected.write.parquet(quarantine_path)
    runs.write.parquet(runs_path)


def run_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stats.run_time_model(spark, run_table(spark, tables_dir))
