"""Files on any storage that Spark reaches, through the file systems that the session has set up."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """The file system and the path on it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def write_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` as one file; False, with nothing written, if the file exists already."""
    files, place = _located(spark, path)
    try:
        out = files.create(place, False)
    except Py4JJavaError as error:
        if files.exists(place):
            return False
        raise error
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it doesn't exist."""
    files, place = _located(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def has_files(df: DataFrame) -> bool:
    return len(df._jdf.inputFiles()) > 0


def session_with(spark: SparkSession, settings: dict) -> SparkSession:
    """A session with the settings of ``spark`` but for the given ones; ``spark`` itself keeps its own."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, for reading folders of very many small files.

    Spark packs files into tasks by size and counts 4 MB for opening each, so a task gets about thirty
    files however small they are. Here opening counts 16 KB. Likewise, files given one by one, as streams
    give them, are looked up by a few tasks instead of up to 10,000. Where a file lies isn't looked up, since
    no host is near to all the files of a task.
    """
    lookups = 4 * spark.sparkContext.defaultParallelism
    return session_with(spark, {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(lookups),
        "spark.sql.sources.ignoreDataLocality": "true",
    })


def listed_files(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``file``: the bare name of every file that ``df`` reads, and of the empty ones that it skips.

    The names go from Spark's own listing into a table of ``spark`` without passing through Python.
    """
    jvm = spark.sparkContext._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    table = DataFrame(spark._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)
    encoded = F.replace(F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B"))
    return table.select(F.url_decode(encoded).alias("file")).distinct()
