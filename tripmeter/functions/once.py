"""Selecting columns that are costly to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)``, with each value computed once per row.

    After a plain select, Spark moves filters on the new columns below it and there repeats the
    expressions behind them, once for each mention. It doesn't do so for rows that come out of an array.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
