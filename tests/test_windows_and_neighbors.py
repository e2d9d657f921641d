"""Sliding windows across ranges of time, and rows whose neighbours all match."""

from __future__ import annotations

import random

import pytest
from conftest import as_bag, rows_of
from pyspark.sql import functions as F

from tessera.operators import windows
from tessera.operators.joins import all_neighbors_match


@pytest.mark.parametrize("size,step,steps", [(3, 60, 2), (3, 15, 4), (1, 1, 1), (4, 1, 2048)])
def test_windows_equal_brute_force_at_any_range(spark, monkeypatch, size, step, steps):
    monkeypatch.setattr(windows, "RANGE_STEPS", steps)
    rng = random.Random(size * step)
    rows = [(rng.choice("ab"), rng.randrange(-40, 40) * step + rng.choice([0, 0, 0, step // 2]), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(400)]
    best = {}
    for k, t, v in rows:
        if v is not None:
            best[k, t] = max(v, best.get((k, t), v))
    want = [(k, t, tuple(best[k, t + i * step] for i in range(size))) for k, t in best if all((k, t + i * step) in best for i in range(size))]
    got = windows.sliding_windows(spark.createDataFrame(rows, "k string, t long, v double"), ["k"], "t", "v", size, step)
    assert want and as_bag(rows_of(got)) == as_bag(want)


def test_windows_of_a_long_series_without_key(spark):
    readings = spark.range(100_000).select((F.col("id") * 60).alias("t"), F.col("id").alias("v"))
    assert windows.sliding_windows(readings, [], "t", "v", 3, 60).count() == 99_998


def test_neighbors_with_repeats_loops_and_missing_ones(spark):
    rows = spark.createDataFrame(
        [(1, 10, True, "a"), (1, 10, True, "a"), (2, 10, True, "b"), (3, 10, False, "c"), (1, 11, True, "d"), (4, 10, True, "e"), (5, 10, True, None), (None, 10, True, "f"), (6, None, True, "g")],
        "node long, at long, full boolean, note string",
    )
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 1), (4, 9), (5, 5), (5, 1), (7, 1), (6, 6), (2, None)], "node long, near long")
    got = all_neighbors_match(rows, edges, "node", "near", ["at"], F.col("full"))
    assert as_bag(rows_of(got)) == as_bag([(1, 10, True, "a"), (1, 10, True, "a"), (5, 10, True, None), (6, None, True, "g")])
    scans = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line and "full#" in line]
    assert len(scans) == 1
