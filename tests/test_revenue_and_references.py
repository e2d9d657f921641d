"""Sales at changing prices, and rows that refer to nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import as_bag, duckdb_rows, rows_of

from tessera.operators.periods import value_on_day
from tessera.plans import references, reports, revenue
from tessera.sources.schemas import PRICES, PRODUCT_UNITS, PRODUCTS
from tessera.sources.text import read_lines


def day(text):
    return dt.date.fromisoformat(text)


SOLD = [
    ("A", "2020-12-31", 5),  # before the first period
    ("A", "2021-01-01", 2),  # first day
    ("A", "2021-01-01", 2),  # a copy
    ("A", "2021-03-31", 3),  # last day
    ("A", "2021-04-01", 7),  # between periods
    ("A", "2021-05-01", 1),  # a period of one day
    ("A", "2022-07-01", 4),  # within a period of years
    ("B", "2021-02-01", None),
    ("B", "2021-02-02", 6),  # no price at all
    ("C", "2021-02-02", 8),  # not in the product list
    ("D", "2021-02-02", 9),  # no category
]
VALID = [
    ("A", "2021-01-01", "2021-03-31", 10.0),
    ("A", "2021-05-01", "2021-05-01", 20.0),
    ("A", "2021-06-01", "2031-06-01", 0.5),
    ("A", "2021-04-02", "2021-03-01", 99.0),  # ends before it starts
    ("C", "2021-01-01", "2021-12-31", 1.0),
]


def test_revenue_before_within_between_and_after_periods(spark):
    units = spark.createDataFrame([(p, day(d), n) for p, d, n in SOLD], PRODUCT_UNITS)
    prices = spark.createDataFrame([(p, day(a), day(b), x) for p, a, b, x in VALID], PRICES)
    products = spark.createDataFrame([("A", "a", "toys"), ("B", "b", "toys"), ("D", "d", None)], PRODUCTS)
    assert as_bag(rows_of(revenue.sales_revenue(products, prices, units))) == as_bag([
        ("toys", 2020, 5, 0.0, 5),
        ("toys", 2021, 19, 70.0, 13),
        ("toys", 2022, 4, 2.0, 0),
        (None, 2021, 17, 8.0, 9),
    ])


def test_latest_of_overlapping_periods_counts_and_rows_stay_single(spark):
    days = spark.createDataFrame([("A", day(f"2021-01-{d:02}")) for d in (1, 5, 9, 9)], "k string, d date")
    periods = [("A", "1900-01-01", "2021-01-31", 1.0), ("A", "2021-01-05", "2021-01-08", 2.0), ("A", "2021-01-05", "2021-01-06", 3.0), ("A", "2021-01-01", "2021-01-31", None)]
    held = spark.createDataFrame([(k, day(a), day(b), x) for k, a, b, x in periods * 2], "k string, start_date date, end_date date, x double")
    got = [(r.d.day, r.x) for r in value_on_day(days, held, ["k"], "d", "x").collect()]
    assert sorted(got) == [(1, 1.0), (5, 3.0), (9, 1.0), (9, 1.0)]
    assert [r.x for r in value_on_day(days, held.limit(0), ["k"], "d", "x").collect()] == [None] * 4


def test_revenue_job_reads_text_and_writes_lines(spark, tmp_path):
    def lines(name, *rows):
        (tmp_path / name).write_text("".join(f"{r}\n" for r in rows))
        return str(tmp_path / name)

    out = str(tmp_path / "out")
    inputs = lines("products", "A,a,toys"), lines("prices", "A,2021/01/31,2022/12/31,98.7"), lines("units", "A,2021/01/31,2", "A,2023/01/01,1")
    got = reports.sales_revenue_job(spark, *inputs, out, fmt="text")
    assert as_bag(rows_of(got)) == [("toys", 2021, 2, 197.4, 0), ("toys", 2023, 1, 0.0, 1)]
    assert as_bag(rows_of(read_lines(spark, out))) == [("toys,2021,2,197.4,0",), ("toys,2023,1,0.0,1",)]
    with pytest.raises(FileExistsError):
        reports.sales_revenue_job(spark, *inputs, out, fmt="text")


def test_dangling_rows_keep_repeats(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("A", 2), ("A", 2), ("a ", 3), (None, 4)], "k string, v int")
    ids = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    out = str(tmp_path / "out")
    assert references.set_aside_dangling(rows, "k", ids, out) == (5, 4, 2)
    assert as_bag(rows_of(spark.read.parquet(out))) == as_bag([("A", 2), ("A", 2), ("a ", 3), (None, 4)])
    lists = spark.createDataFrame([(1, [2, 3, 3]), (2, []), (3, [None, 1])], "id long, near array<long>")
    assert references.set_aside_dangling(lists, "near", lists.select("id").where("id < 3"), str(tmp_path / "near")) == (4, 2, 1)
    assert references.set_aside_dangling(rows.limit(0), "k", ids, str(tmp_path / "none")) == (0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_references_of_the_tables_equal_sql(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = references.dangling_references_job(spark, data_dir, str(tmp_path / "out"))
    want = duckdb_rows(data_dir, references.DANGLING_REFERENCES_SQL)
    assert len(want) == 7 and any(r[2] for r in want)
    assert as_bag(rows_of(got)) == as_bag(want)
    for reference, _, n_missing, _ in want:
        assert spark.read.parquet(str(tmp_path / "out" / reference)).count() == n_missing
    with pytest.raises(FileExistsError):
        references.dangling_references_job(spark, data_dir, str(tmp_path / "out"))
