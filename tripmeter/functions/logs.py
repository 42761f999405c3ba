"""Reading settings and timings out of benchmark run-log text.

A run log starts with a line ``Config:  [(k, v), ...]`` that lists the job's configuration as
quoted pairs (``u'...'`` in Python 2 style files, ``'...'`` otherwise), followed by four timings:
``Dataframe load time:``, ``RDD.count time:``, ``RDD Calculation time:`` and ``Total time:``.
Files can be cut off anywhere or be empty, so every extractor returns null instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_QUOTED = r"u?'([^']*)'"
_PAIR = rf"\(\s*{_QUOTED}\s*,\s*{_QUOTED}\s*\)"

# Labels of the four timings a run log reports, in file order.
LOAD_LABEL = "Dataframe load time:"
COUNT_LABEL = "RDD.count time:"
CALC_LABEL = "RDD Calculation time:"
TOTAL_LABEL = "Total time:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cores(content) -> Column:
    """Text between the first 'local[' and the next ']' ('*', '4', ...); null when there is none."""
    text = _col(content)
    start = F.instr(text, "local[")
    rest = F.substring(text, start + F.lit(6), F.lit(2**31 - 1))
    end = F.instr(rest, "]")
    return F.when((start > 0) & (end > 1), F.substring(rest, F.lit(1), end - F.lit(1)))


def config_value(content, key: str) -> Column:
    """Value of the configuration pair with this exact key, quoted either way; null when absent."""
    pattern = r"\(\s*u?'" + key.replace(".", r"\.") + r"'\s*,\s*" + _QUOTED + r"\s*\)"
    return F.nullif(F.regexp_extract(_col(content), pattern, 1), F.lit(""))


def driver_memory(content) -> Column:
    """The spark.driver.memory setting, such as '500m'."""
    return config_value(content, "spark.driver.memory")


def timing(content, label: str) -> Column:
    """Number after the first occurrence of ``label`` and optional spaces, as a double, else null.

    A file cut off inside the number yields the digits that are present.
    """
    escaped = label.replace(".", r"\.")
    pattern = rf"(?s)^.*?{escaped}[ \t]*({_NUMBER})?"
    return F.nullif(F.regexp_extract(_col(content), pattern, 1), F.lit("")).try_cast("double")


def total_seconds(content) -> Column:
    return timing(content, TOTAL_LABEL)


def config_line(content) -> Column:
    """The text of the line that starts with 'Config:', or null when there is none."""
    line = F.regexp_extract(_col(content), r"(?m)^Config:([^\r\n]*)", 0)
    return F.nullif(line, F.lit(""))


def config_pairs(content) -> Column:
    """Array of (key, value) structs for every complete pair on the Config line, in list order."""
    line = F.coalesce(config_line(content), F.lit(""))
    keys = F.regexp_extract_all(line, F.lit(_PAIR), 1)
    values = F.regexp_extract_all(line, F.lit(_PAIR), 2)
    return F.arrays_zip(keys.alias("key"), values.alias("value"))


def first_config_value(content, key: str) -> Column:
    """Exact value of the first complete pair with this key on the Config line; null when absent."""
    return F.get(F.filter(config_pairs(content), lambda pair: pair["key"] == key), 0)["value"]


def is_blank(content) -> Column:
    """True when the text holds no non-white-space character."""
    return ~_col(content).rlike(r"\S")
