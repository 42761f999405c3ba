"""The trip and run-log jobs as restartable Structured Streaming queries.

Every stream reads new files from a folder (each file is processed once, when first seen),
keeps its progress and state in a checkpoint folder, and writes through ``foreachBatch`` in a way
that is idempotent per batch, so a restart neither skips nor repeats a file.
"""

from pyspark.sql import SparkSession

from tripmeter.sources.storage import session_with

# Files of any age are read: by default a file source ignores, without a message, files more than a
# week older than the newest one it has seen.
ANY_AGE = "36500d"


def small_state_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, for streams that keep a few dozen sums.

    Every batch opens and saves each part of a stream's state, even empty ones. By default there are 200,
    which takes far longer than adding up the rows; such small state needs one.
    """
    return session_with(spark, {"spark.sql.shuffle.partitions": "1"})
