"""The folder for intermediate tables, which the driver and all executors must reach."""

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Where none is set, a session in local mode gets a new temporary one; on a cluster that is an error,
    since no machine would see what the others wrote.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once, so that its parts are neither computed again nor ordered anew when read again."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
