"""Text readers and writers, report jobs, streaming restarts, and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, rows_of
from tessera.plans import products, reports, sensors
from tessera.session import fresh_folder
from tessera.sources.schemas import JOB_OFFERS, SENSOR_READINGS
from tessera.sources.tables import load, table_path
from tessera.sources.text import (
    read_delimited,
    read_key_value,
    read_lines,
    read_neighbor_lists,
    read_text_table,
    write_key_value,
    write_lines,
)
from tessera.streaming import running
from tessera.streaming.result_table import read_newest


def write_files(folder, texts):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i}.txt"), "w") as fh:
            fh.write(text)
    return folder


def test_csv_reader_keeps_text_as_stored(spark, tmp_path):
    path = write_files(str(tmp_path / "ok"), ['S1,2020-01-01,50.0\n S2 ,2020-01-02,\n"q",2020-01-03,1.5\n'])
    got = rows_of(read_delimited(spark, path, SENSOR_READINGS))
    assert as_bag(got) == as_bag(
        [("S1", "2020-01-01", 50.0), (" S2 ", "2020-01-02", None), ('"q"', "2020-01-03", 1.5)]
    )


@pytest.mark.parametrize(
    "bad", ["S1,2020-01-01\n", "S1,2020-01-01,1.0,9\n", "S1,2020-13-01,1.0\n", "S1,2020-01-01,x\n"]
)
def test_csv_reader_fails_on_malformed_lines(spark, tmp_path, bad):
    path = write_files(str(tmp_path / "bad"), ["S0,2020-01-01,1.0\n" + bad])
    with pytest.raises(Exception):
        read_delimited(spark, path, SENSOR_READINGS).collect()


def test_header_lines_are_dropped_in_any_file(spark, tmp_path):
    # Offers and candidate numbers are made up for the test.
    path = write_files(
        str(tmp_path / "offers"),
        ["OfferID,JobID,Salary,Status,SSN\n1,2,100000.0,Rejected ,X1\n", "2,3,,,X2\n", "OfferID,JobID,Salary,Status,SSN\n"],
    )
    got = as_bag(rows_of(read_text_table(spark, path, "job_offers")))
    assert got == [(1, 2, 100000.0, "Rejected ", "X1"), (2, 3, None, None, "X2")]
    bad = write_files(str(tmp_path / "offers_bad"), ["1,2,3.0,A\n"])
    with pytest.raises(Exception):
        read_delimited(spark, bad, JOB_OFFERS, header_token="OfferID").collect()


def test_slash_dates_and_neighbour_lists(spark, tmp_path):
    units = write_files(str(tmp_path / "units"), ["ID1000042,2021/04/30,1234\nID2,2021/05/01,\n"])
    assert as_bag(rows_of(read_text_table(spark, units, "product_units"))) == [
        ("ID1000042", "2021-04-30", 1234),
        ("ID2", "2021-05-01", None),
    ]
    nb = write_files(str(tmp_path / "nb"), ["1,3 2\n2,\n"])
    assert as_bag(rows_of(read_neighbor_lists(spark, nb))) == [(1, (3, 2)), (2, ())]


def test_lines_render_doubles_dates_and_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", dt.date(2015, 1, 1), 50.0), ("B", dt.date(2015, 1, 2), None), ("C", dt.date(2015, 1, 3), 12345678.9)],
        SENSOR_READINGS,
    )
    out = str(tmp_path / "lines")
    write_lines(df, out)
    assert as_bag(rows_of(read_lines(spark, out))) == [
        ("A,2015-01-01,50.0",),
        ("B,2015-01-02,",),
        ("C,2015-01-03,12345678.9",),
    ]
    with pytest.raises(Exception):
        write_lines(df, out)


def test_key_value_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    out = str(tmp_path / "kv")
    write_key_value(df, out, "k", ["v"])
    with open(os.path.join(out, "extra.txt"), "w") as fh:
        fh.write("lonely\n")
    got = as_bag(rows_of(read_key_value(spark, out)))
    assert got == [("a", "1.5"), ("b", ""), ("lonely", None)]


def test_report_job_refuses_existing_folder_without_writing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out1, out2 = str(tmp_path / "one"), str(tmp_path / "two")
    os.makedirs(out2)
    with pytest.raises(FileExistsError):
        reports.sales_report_job(
            spark, table_path(data_dir, "products"), table_path(data_dir, "product_units"), out1, out2
        )
    assert not os.path.exists(out1)


def test_report_job_lines_equal_query_results(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    got = reports.sales_report_job(
        spark,
        table_path(data_dir, "products"),
        table_path(data_dir, "product_units"),
        str(tmp_path / "a"),
        str(tmp_path / "b"),
    )
    units = load(spark, data_dir, "product_units")
    want = [(1, r[0]) for r in rows_of(products.products_sales_decreased(units))] + [
        (2, f"{y},{p}") for y, p in rows_of(products.best_sellers_per_year(units))
    ]
    assert as_bag(rows_of(got)) == as_bag(want)


def test_stream_resumes_without_counting_twice(spark, data_root, tmp_path):
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    full = load(spark, os.path.join(data_root, "sf0.01"), "sensor_readings")
    first, second = full.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(src, "a"))
    state = fresh_folder(spark, "stream-test")
    pattern = os.path.join(src, "*")

    def run_once():
        stream = running.read_stream(spark, pattern, "sensor_readings")
        return running.run_available(running.critical_counts_stream(stream), state, ["sensor_id"])

    run_once()
    run_once()
    second.write.parquet(os.path.join(src, "b"))
    got = run_once()
    want = sensors.sensor_critical_ranking(full)
    assert as_bag(rows_of(got)) == as_bag(rows_of(want))


def test_registered_streams_equal_batch_results(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = rows_of(running.run_station_critical_share_stream(spark, data_dir))
    from tessera.plans import stations

    want = rows_of(stations.run_station_critical_share(spark, data_dir))
    assert as_bag(got) == as_bag(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    df = products.run_products_sales_decreased(spark, data_dir)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [" in plan and "sale_date" in plan.split("PushedFilters: [", 1)[1]
    one_column = _plan(sensors.run_sensor_max(spark, data_dir))
    assert "ReadSchema: struct<pm10:double>" in one_column


def test_shuffle_partitions_follow_input_size(spark, data_root):
    from tessera.session import input_bytes, size_shuffle_partitions

    data_dir = os.path.join(data_root, "sf0.1")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        paths = [table_path(data_dir, "purchases")]
        size = input_bytes(spark, paths)
        assert size == os.path.getsize(paths[0])
        assert size_shuffle_partitions(spark, paths, target_bytes=1024 * 1024, minimum=1) >= 3
        assert size_shuffle_partitions(spark, paths) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_stream_without_matching_rows_gives_empty_result(spark, tmp_path):
    src = str(tmp_path / "quiet")
    spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 10.0), ("B", dt.date(2020, 1, 2), None)], SENSOR_READINGS
    ).write.parquet(os.path.join(src, "a"))
    stream = running.read_stream(spark, os.path.join(src, "*"), "sensor_readings")
    counts = running.critical_counts_stream(stream)
    assert rows_of(running.run_available(counts, fresh_folder(spark, "quiet-stream"), ["sensor_id"])) == []
    missing = fresh_folder(spark, "never-written")
    assert rows_of(read_newest(spark, missing, counts.schema, ["sensor_id"])) == []


def test_command_line_writes_result_lines(data_root, tmp_path):
    import subprocess
    import sys

    out = str(tmp_path / "ranking")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [
            sys.executable,
            "-m",
            "tessera.cli",
            "sensors.run_sensor_critical_ranking",
            os.path.join(data_root, "sf0.001"),
            out,
        ],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                lines.extend(fh.read().splitlines())
    counts = [int(line.split(",")[1]) for line in lines]
    assert counts and counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "value,text",
    [
        (50.0, "50.0"),
        (0.0, "0.0"),
        (-1.0, "-1.0"),
        (0.001, "0.001"),
        (0.0001, "0.0001"),
        (9999999.5, "9999999.5"),
        (10000000.0, "10000000.0"),
        (12345678.9, "12345678.9"),
        (-250000000.0, "-250000000.0"),
        (1e20, "100000000000000000000.0"),
        (None, ""),
    ],
)
def test_doubles_render_as_plain_decimals(spark, value, text):
    from tessera.sources.text import lines_of

    df = spark.createDataFrame([(value,)], "x double")
    assert rows_of(lines_of(df)) == [(text,)]


def test_report_job_reads_text_inputs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    units = load(spark, data_dir, "product_units")
    units_text = str(tmp_path / "units_text")
    line = F.concat_ws(
        ",",
        "product_id",
        F.date_format("sale_date", "yyyy/MM/dd"),
        F.coalesce(F.col("units").cast("string"), F.lit("")),
    )
    units.select(line.alias("line")).write.text(units_text)
    products_text = str(tmp_path / "products_text")
    write_lines(load(spark, data_dir, "products"), products_text)
    from_text = reports.sales_report_job(
        spark, products_text, units_text, str(tmp_path / "t1"), str(tmp_path / "t2"), fmt="text"
    )
    from_parquet = reports.sales_report_job(
        spark,
        table_path(data_dir, "products"),
        table_path(data_dir, "product_units"),
        str(tmp_path / "p1"),
        str(tmp_path / "p2"),
    )
    assert as_bag(rows_of(from_text)) == as_bag(rows_of(from_parquet))


def test_report_command_line(data_root, tmp_path):
    import subprocess
    import sys

    data_dir = os.path.join(data_root, "sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out1, out2 = str(tmp_path / "countries"), str(tmp_path / "cities")
    done = subprocess.run(
        [
            sys.executable,
            "-m",
            "tessera.plans.reports",
            "energy",
            table_path(data_dir, "houses"),
            table_path(data_dir, "house_power"),
            out1,
            out2,
        ],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.exists(os.path.join(out1, "_SUCCESS")) and os.path.exists(os.path.join(out2, "_SUCCESS"))


def test_text_entry_points_equal_parquet_ones(spark, data_root, tmp_path):
    from tessera.plans import energy, recruitment

    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.01")
    houses_text, offers_text = str(tmp_path / "houses"), str(tmp_path / "offers")
    write_lines(load(spark, data_dir, "houses"), houses_text)
    write_lines(load(spark, data_dir, "job_offers"), offers_text)
    pairs = [
        (energy.run_city_most_small_houses_from_text(spark, houses_text), energy.run_city_most_small_houses(spark, data_dir)),
        (
            energy.run_countries_with_large_cities_from_text(spark, houses_text),
            energy.run_countries_with_large_cities(spark, data_dir),
        ),
        (recruitment.run_jobs_only_rejected_from_text(spark, offers_text), recruitment.run_jobs_only_rejected(spark, data_dir)),
    ]
    for from_text, from_parquet in pairs:
        assert as_bag(rows_of(from_text)) == as_bag(rows_of(from_parquet))
    out = str(tmp_path / "rejected")
    recruitment.run_jobs_only_rejected_from_text(spark, offers_text, out=out)
    assert all("\t" in line for (line,) in rows_of(read_lines(spark, out)))


def test_report_job_rejects_a_retyped_input(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    retyped = str(tmp_path / "units_retyped")
    load(spark, data_dir, "product_units").withColumn("units", F.col("units").cast("string")).write.parquet(retyped)
    with pytest.raises(ValueError, match="units"):
        reports.sales_report_job(
            spark, table_path(data_dir, "products"), retyped, str(tmp_path / "a"), str(tmp_path / "b")
        )
    assert not os.path.exists(str(tmp_path / "a"))
