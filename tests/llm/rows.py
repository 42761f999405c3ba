"""Small document tables made up for the tests."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: dict, **more) -> DataFrame:
    """Rows of ``doc_id`` and ``text``, with columns whose names clash with the operators' own."""
    rows = [(i, t, None, "x", 1, 2) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, count long, spans int"
    return spark.createDataFrame(rows, schema).repartition(3)


ODD = {-5: None, -4: "", -3: " \n\t ", -2: "\n", -1: "word", 0: "Word", 1: "é\x00ß 😀", 2: "x" * 3000}
