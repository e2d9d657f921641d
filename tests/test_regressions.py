"""Inputs at the edges of what the jobs accept, with rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import double_text
from tessera.operators.aggregates import first_copy
from tessera.operators.windows import sliding_windows
from tessera.plans import datacenters, energy, products, purchases, reports, series, stations
from tessera.sources.schemas import STATION_NEIGHBORS, STATION_READINGS
from tessera.sources.tables import load
from tessera.sources.text import read_text_table


def test_doubles_read_back_unchanged_from_plain_text(spark):
    values = [1e-13, 1.23456789e-05, 1e27, 1.7976931348623157e308, 5e-324, -2.5e-7, 12345678.9, 1e7, 0.0, -0.001, 50.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t")).collect()
    assert [None if r.t is None else float(r.t) for r in rows] == values
    assert not any("E" in r.t for r in rows if r.t)
    assert [r.t for r in rows[:2]] == ["0.0000000000001", "0.0000123456789"]
    assert rows[6].t == "12345678.9" and rows[7].t == "10000000.0"


def test_a_trace_above_the_daily_limit_is_heavy(spark):
    houses = spark.createDataFrame([(1, "A", "IT"), (2, "B", "FR")], "house_id long, city string, country string")
    day = dt.date(2022, 5, 1)
    power = spark.createDataFrame([(1, day, 10950.0001), (2, day, 10950.0)], "house_id long, reading_date date, kwh double")
    assert [r.country for r in energy.countries_without_heavy_users(houses, power).collect()] == ["FR"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_year_bounds_do_not_follow_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    sold = spark.sql("""SELECT sold_at, 1L AS user_id, item_id, 1.0D AS price FROM VALUES
        (TIMESTAMP_NTZ'2019-12-31 23:30:00', 1L), (TIMESTAMP_NTZ'2020-01-01 00:30:00', 2L), (TIMESTAMP_NTZ'2020-12-31 23:59:59', 3L) AS t(sold_at, item_id)""")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {n: purchases.users_many_distinct_items(sold, start="2020-01-01", end="2020-12-31", min_items=n).count() for n in (2, 3)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {2: 1, 3: 0}


# Deliberately broken lines, made up for the test.
@pytest.mark.parametrize("line", ["a,2015,1.0", "a,2015-01-01 xyz,1.0", "a,2015-01-01,5.0d", "a,2015-01-01", "a,2015-01-01,1.0,x", "a,2015-01-01,one", ""])
def test_a_malformed_line_fails_whatever_is_read(spark, tmp_path, line):
    (tmp_path / "part").write_text(f"a,2015-01-01,1.0\n{line}\nb,2015-01-02,\n")
    table = read_text_table(spark, str(tmp_path), "sensor_readings")
    for read in (table.collect, table.count, table.select("sensor_id").collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            read()


def test_a_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([("a", dt.date(2015, 1, 1))], "sensor_id string, reading_date date").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    with pytest.raises(ValueError, match="pm10"):
        load(spark, str(tmp_path), "sensor_readings")


def test_nulls_are_no_centre_no_time_and_no_season(spark):
    day = dt.date(2021, 1, 1)
    power = spark.createDataFrame([(1, day, 2000.0), (None, day, 2000.0)], "dc_id long, date date, kwh double")
    centres = spark.createDataFrame([(1,), (2,)], "dc_id long")
    assert datacenters.dc_widespread_high_dates(power, centres, share=1.0).count() == 0
    readings = spark.createDataFrame([(None, 1.0)], "ts long, v double")
    assert sliding_windows(readings, [], "ts", "v", 3, 1).count() == 0
    episodes = spark.createDataFrame([(1, None), (2, 1)], "series_id long, season int")
    shows = spark.createDataFrame([(1, "Comedy"), (2, "Comedy")], "series_id long, genre string")
    assert {r.series_id: r.avg_episodes for r in series.series_avg_episodes(episodes, shows).collect()} == {1: None, 2: 1.0}


def test_houses_per_city_and_heavy_cities_count_by_threshold(spark):
    houses = spark.createDataFrame(
        [(k, "A" if k < 3 else "B", "IT") for k in range(4)] + [(9, "C", "FR")], "house_id long, city string, country string"
    )
    assert [r.country for r in energy.countries_with_large_cities(houses, 1.5).select("country").collect()] == ["IT"]


def test_equal_output_folders_are_refused_before_writing(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    with pytest.raises(ValueError, match="both results"):
        reports.sales_report_job(spark, f"{folder}/products.parquet", f"{folder}/product_units.parquet", out, out + "/")
    assert not os.path.exists(out)


def test_days_of_unlisted_products_count_once(spark):
    listed = spark.createDataFrame([("a", "A", "x"), (None, "N", "x")], "product_id string, name string, category string")
    first, second = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    rows = [("a", first, 1), ("b", first, 1), ("b", first, 1), ("b", second, None), ("c", first, 0), (None, first, 5)]
    units = spark.createDataFrame(rows, "product_id string, sale_date date, units int")
    found = {r.product_id: r.n_days for r in products.unlisted_product_days(listed, units).collect()}
    assert found == {"b": 2, "c": 1}


def test_a_station_that_lists_itself_is_its_own_neighbour(spark):
    day = dt.date(2024, 3, 1)
    readings = spark.createDataFrame([(1, day, 1, 0, 0, 0), (2, day, 2, 0, 0, 0)], STATION_READINGS)
    lists = spark.createDataFrame([(1, [1, 2]), (1, [2, None]), (2, None)], STATION_NEIGHBORS)
    found = stations.station_neighbor_pressure(readings, lists).collect()
    assert [(r.station_id, r.hour, r.n_neighbors, r.n_full_neighbors) for r in found] == [(1, 1, 3, 1)]


def test_copies_of_one_id_are_removed_in_many_tasks(spark):
    rows = spark.range(2000).selectExpr("CAST(NULL AS long) AS id", "id % 500 AS day")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = first_copy(rows, ["id", "day"]).select(F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(kept) == 500 and len({r.task for r in kept}) > 1
