"""Reload and restart behaviour: curated tables, feed ingest and the streaming jobs."""

import os
import shutil

import pytest

from tests.edge_rows import EDGE_ROWS, write_trip_file
from tripmeter.plans import ingest

from tripmeter.streaming import feed as feed_stream
from tripmeter.streaming import trips as trip_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_curated_table_replaces_reloaded_files(spark, scratch):
    data = os.path.join(scratch, "data")
    write_trip_file(data, "trips_2016_01_0000.csv", EDGE_ROWS[:9])
    write_trip_file(data, "trips_2016_02_0000.csv", EDGE_ROWS[9:])
    table = os.path.join(scratch, "table")
    ingest.load_trip_files(spark, os.path.join(data, "trips_2016_01_0000.csv"), table)
    ingest.load_trip_files(spark, os.path.join(data, "*.csv"), table)
    ingest.load_trip_files(spark, os.path.join(data, "trips_2016_02_0000.csv"), table)
    got = ingest.read_trip_table(spark, table)
    assert got.count() == len(EDGE_ROWS)
    assert got.groupBy("source_file").count().count() == 2


def test_feed_ingest_rerun_does_not_duplicate(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    path = write_trip_file(feed_dir, "feed_2016_01_00000.csv", EDGE_ROWS)
    with open(path, "a") as out:
        out.write("<<< transfer interrupted >>>\n\n")
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for _ in range(2):
        ingest.ingest_feed(spark, os.path.join(feed_dir, "*.csv"), table, quarantine)
    records = ingest.read_feed_table(spark, table)
    assert records.count() == 16
    assert sorted(r["line_no"] for r in ingest.read_quarantine(spark, quarantine).collect()) == [18, 19, 20]


def test_streaming_feed_ingest_equals_full_load(spark, scratch):
    source = os.path.join(scratch, "source")
    write_trip_file(source, "feed_2016_01_00000.csv", EDGE_ROWS[:9])
    write_trip_file(source, "feed_2016_02_00000.csv", EDGE_ROWS[9:])
    full_t, full_q = os.path.join(scratch, "ft"), os.path.join(scratch, "fq")
    ingest.ingest_feed(spark, os.path.join(source, "*.csv"), full_t, full_q)
    landing = os.path.join(scratch, "landing")
    t, q, ckpt = (os.path.join(scratch, n) for n in ("t", "q", "ckpt"))
    os.makedirs(landing)
    for name in sorted(os.listdir(source)):
        shutil.copy(os.path.join(source, name), landing)
        feed_stream.start_feed_ingest(spark, landing, t, q, ckpt).awaitTermination()
    assert _rows(ingest.read_feed_table(spark, t)) == _rows(ingest.read_feed_table(spark, full_t))


@pytest.mark.parametrize("start", [trip_stream.start_monthly_cash_totals])
def test_small_state_is_kept_in_one_part(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    write_trip_file(landing, "a.csv", EDGE_ROWS)
    query = start(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    states = [state["numShufflePartitions"] for p in query.recentProgress for state in p["stateOperators"]]
    assert states and set(states) == {1}
