"""Run-log extractors, CSV line parsing, globs and pointer files on small made-up inputs."""

import os

import pytest
from pyspark.sql import functions as F

from tripmeter.functions import globs
from tripmeter.sources import pointers, trip_files
from tests.edge_rows import EDGE_ROWS, write_trip_file

# Made-up run logs covering the layouts seen in practice.
PY2_LOG = (
    "Config:  [(u'spark.master', u'local[4]'), (u'spark.driver.memory', u'500m'), (u'spark.app.name', u'job')]\r\n"
    "\r\nDataframe load time: 1.25\r\nRDD.count time:9.5e-07\r\nRDD Calculation time: 0.05\r\nTotal time: 42.5\r\n"
)
LOGS = {
    "1.log": PY2_LOG,
    "2.log": PY2_LOG.replace("local[4]", "local[*]"),
    "3.log": PY2_LOG.replace("u'", "'"),
    "4.log": "Config:  [('spark.master', 'local[2]'), ('spark.executor.memory', '1g'), ('spark.driver.memory', '2g')]\n\nTotal time: 7\n",
    "5.log": PY2_LOG.replace("local[4]", "yarn"),
    "6.log": PY2_LOG.split("Total time")[0],
    "7.log": "",
    "8.log": "Config:  [('spark.master', 'local[1]'), ('spark.executor.memory', '8g')]\r\n\r\nTotal time: 1.5e",
    "9.log": "Config:  [('spark.master', 'local[1]'), ('spark.driver.memo",
}
EXPECTED = {
    "1.log": ("4", "500m", 42.5),
    "2.log": ("*", "500m", 42.5),
    "3.log": ("4", "500m", 42.5),
    "4.log": ("2", "2g", 7.0),
    "5.log": (None, "500m", 42.5),
    "6.log": ("4", "500m", None),
    "7.log": (None, None, None),
    "8.log": ("1", None, 1.5),
    "9.log": ("1", None, None),
}


@pytest.fixture()
def log_folder(scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    for name, text in LOGS.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize(
    "glob,names",
    [
        ("data/trips_2016_*.csv", {"trips_2016_01_0000.csv", "trips_2016_07_0003.csv", "trips_2016_12_0001.csv"}),
        ("data/trips_2016_{07,12}_*.csv", {"trips_2016_07_0003.csv", "trips_2016_12_0001.csv"}),
        ("data/trips_2016_0[1-3]_*.csv", {"trips_2016_01_0000.csv"}),
        ("data/trips_2016_07_000?.csv", {"trips_2016_07_0003.csv"}),
    ],
)
def test_glob_reads_and_glob_regex_agree(spark, scratch, glob, names):
    for n in ["trips_2016_01_0000.csv", "trips_2016_07_0003.csv", "trips_2016_12_0001.csv"]:
        write_trip_file(os.path.join(scratch, "data"), n, EDGE_ROWS[:2])
    read = trip_files.read_raw_trip_files(spark, os.path.join(scratch, glob))
    assert {r["source_file"] for r in read.select("source_file").distinct().collect()} == names
    candidates = spark.createDataFrame([("data/" + n,) for n in os.listdir(os.path.join(scratch, "data"))], "rel string")
    pattern = spark.createDataFrame([(glob,)], "g string").select(globs.glob_regex_column("g").alias("p"))
    matched = candidates.join(pattern, F.expr("rel rlike p")).collect()
    assert {r["rel"][5:] for r in matched} == names


def test_glob_matching_nothing_is_an_error(spark, scratch):
    write_trip_file(os.path.join(scratch, "data"), "trips_2016_01_0000.csv", EDGE_ROWS[:2])
    with pytest.raises(Exception):
        trip_files.read_raw_trip_files(spark, os.path.join(scratch, "data", "trips_2015_*.csv"))


def test_pointer_first_line_only(spark, scratch):
    write_trip_file(os.path.join(scratch, "data"), "trips_2016_01_0000.csv", EDGE_ROWS[:2])
    write_trip_file(os.path.join(scratch, "data"), "trips_2016_02_0000.csv", EDGE_ROWS[6:7])
    pointer = os.path.join(scratch, "dataPath.txt")
    with open(pointer, "w") as out:
        out.write("  data/trips_2016_02_*.csv  \ndata/trips_2016_*.csv\n")
    trips = pointers.scan_from_pointer(spark, scratch, pointer).collect()
    assert [(r["source_file"], r["taxi_id"], r["payment_type"]) for r in trips] == [
        ("trips_2016_02_0000.csv", 7, "Cash Voucher")
    ]


def test_pointer_matches_lists_unmatched_pointer(spark):
    lines = spark.createDataFrame(
        [("p1", 1, " data/a_*.csv "), ("p1", 2, "data/*"), ("p2", 1, "feed/none_*.csv")],
        "pointer_file string, line_no int, line string",
    )
    trips = spark.createDataFrame([("a_1.csv",), ("a_2.csv",), ("b_1.csv",)], "file_name string")
    feeds = spark.createDataFrame([("f_1.csv",)], "file_name string")
    got = sorted(tuple(r) for r in pointers.pointer_matches(lines, trips, feeds).collect())
    assert got == [("p1", "data/a_*.csv", "a_1.csv"), ("p1", "data/a_*.csv", "a_2.csv"), ("p2", "feed/none_*.csv", None)]
