"""Result tables of streams: state, restarts, and merges while others read."""

from __future__ import annotations

import datetime as dt
import os

from conftest import as_bag, rows_of

from tessera.session import fresh_folder
from tessera.sources.schemas import STATION_READINGS
from tessera.streaming import running
from tessera.streaming.result_table import TableWriter, read_newest

SCHEMA = "k string, n long, s string"


def write(spark, writer, batch_id, *rows):
    writer(spark.createDataFrame(rows, SCHEMA), batch_id)


def newest(spark, table):
    return read_newest(spark, table, spark.createDataFrame([], SCHEMA).schema, ["k"])


def test_readers_see_every_key_once_before_during_and_after_merges(spark):
    table = fresh_folder(spark, "result")
    writer = TableWriter(table, ["k"], merge_every=3)
    write(spark, writer, 0, ("a", 1, "x"), ("b", 1, None))
    write(spark, writer, 1, ("a", 2, None))
    write(spark, writer, 2, ("c", 1, "z"))
    want = [("a", 2, None), ("b", 1, None), ("c", 1, "z")]
    early = newest(spark, table)
    # A merge that hasn't ended: its folder is there, but not marked as complete.
    spark.createDataFrame([("a", 99, "half")], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/_merged=1")
    assert as_bag(rows_of(newest(spark, table))) == want
    write(spark, writer, 3, ("d", 1, "d"))
    assert os.path.exists(f"{table}/_merged=2/_SUCCESS")
    assert as_bag(rows_of(early)) == want
    assert as_bag(rows_of(newest(spark, table))) == [*want, ("d", 1, "d")]
    middle = newest(spark, table)
    for n in range(4, 7):
        write(spark, writer, n, ("a", n, "new"))
    # Folders that the first merge replaced are gone, those in use by readers since are not.
    assert not os.path.exists(f"{table}/_batch=0") and os.path.exists(f"{table}/_batch=3")
    assert as_bag(rows_of(middle)) == [*want, ("d", 1, "d")]
    assert as_bag(rows_of(newest(spark, table))) == [("a", 6, "new"), *want[1:], ("d", 1, "d")]


def test_replayed_batch_replaces_itself_and_other_runs_keep_their_folders(spark):
    table = fresh_folder(spark, "result")
    first = TableWriter(table, ["k"], merge_every=2)
    write(spark, first, 0, ("a", 1, "x"))
    write(spark, first, 1, ("a", 2, "x"))
    again = TableWriter(table, ["k"], merge_every=2)
    write(spark, again, 1, ("a", 3, "x"))
    for n in range(2, 8):
        write(spark, again, n, ("b", n, "y"))
    assert as_bag(rows_of(newest(spark, table))) == [("a", 3, "x"), ("b", 7, "y")]
    assert os.path.exists(f"{table}/_batch=0")


def reading(station, day, hour, minute, free):
    return station, dt.date(2024, 3, day), hour, minute, 1, free


def test_station_state_grows_with_days_and_survives_a_restart(spark, tmp_path):
    source, state = str(tmp_path / "in"), fresh_folder(spark, "stations")
    deliveries = [
        [reading(1, 1, h, m, 2 if h < 20 else 9) for h in range(24) for m in (0, 15, 30, 45)] + [reading(2, 1, 0, 0, None)],
        [reading(1, 1, h, 0, 2 if h < 20 else 9) for h in range(24)] * 2 + [reading(2, 1, 0, 0, 0), reading(1, 2, 0, 0, 3)],
        [reading(1, 1, 0, 0, 2), reading(2, 1, 0, 0, 0)],
    ]
    expected = [[(1, 1, 80, 96)], [(1, 1, 80, 96), (1, 2, 0, 1), (2, 1, 1, 1)], [(1, 1, 80, 96), (1, 2, 0, 1), (2, 1, 1, 1)]]
    for n, (rows, want) in enumerate(zip(deliveries, expected, strict=True)):
        spark.createDataFrame(rows, STATION_READINGS).coalesce(1).write.parquet(f"{source}/{n}")
        stream = running.read_stream(spark, f"{source}/*", "station_readings", files_per_trigger=1)
        query = running.start_upsert_stream(running.station_day_counts_stream(stream), f"{state}/table", f"{state}/checkpoint", ["station_id", "reading_date"], merge_every=1)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == len(want)
        got = read_newest(spark, f"{state}/table", running.station_day_counts_stream(stream).schema, ["station_id", "reading_date"])
        assert sorted((r.station_id, r.reading_date.day, r.critical, r.total) for r in got.collect()) == want
