"""Sequence operators over ordered readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Steps of one range of time; readings of a key and range meet in one group.
RANGE_STEPS = 2048


def period_change(
    df: DataFrame, keys: Sequence[str], period: str, value: str, change: str = "change"
) -> DataFrame:
    """Change of ``value`` from the immediately preceding period of the same key.

    Only a predecessor at exactly ``period - 1`` counts; after a gap there is no
    row. The window is partitioned by the key, whose number of periods is small
    (years of history), so no partition grows with the data.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    return (
        df.select(
            *keys,
            period,
            value,
            prev_period.alias("_pp"),
            (F.col(value) - prev_value).alias(change),
        )
        .where(F.col("_pp") == F.col(period) - 1)
        .drop("_pp")
    )


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    size: int,
    step: int,
    name: str = "values",
) -> DataFrame:
    """Complete windows of ``size`` readings at exactly ts, ts+step, ... per key.

    Time is cut into ranges of ``RANGE_STEPS`` steps, and each key and range is
    a group of its own, so no task sees a whole key, which matters when there is
    no key at all. Only the readings at the start of a range, which windows of
    the range before reach, are copied to it. A repeated timestamp keeps its
    largest value. Only windows with every position filled are returned, with
    the values in time order as an array.
    """
    keys = list(keys)
    length, reach = max(RANGE_STEPS, size) * step, (size - 1) * step
    own = F.floor(F.col(ts) / length)
    near_start = F.col(ts) - own * length < reach
    ranges = F.when(near_start, F.array(own, own - 1)).otherwise(F.array(own))
    dealt = df.where(F.col(value).isNotNull() & F.col(ts).isNotNull()).select(*keys, ts, value, F.explode(ranges).alias("_range"))
    in_order = Window.partitionBy(*keys, "_range").orderBy(ts)
    values = [F.max(value).over(in_order.rangeBetween(i * step, i * step)).alias(f"_v{i}") for i in range(size)]
    windows = dealt.select(*keys, ts, "_range", F.lag(ts).over(in_order).alias("_before"), *values)
    filled = reduce(lambda a, b: a & b, [F.col(f"_v{i}").isNotNull() for i in range(size)])
    first_copy = ~F.col("_before").eqNullSafe(F.col(ts))
    return windows.where(filled & first_copy & (own == F.col("_range"))).select(
        *keys, ts, F.array(*[F.col(f"_v{i}") for i in range(size)]).alias(name)
    )


def strictly_monotone(arr: Column, rising: bool = True) -> Column:
    """True when adjacent elements of ``arr`` strictly rise (or fall)."""
    pairs = F.arrays_zip(F.slice(arr, 1, F.size(arr) - 1), F.slice(arr, 2, F.size(arr)))

    def test(p: Column) -> Column:
        a, b = p.getField("0"), p.getField("1")
        return a < b if rising else a > b

    return F.forall(pairs, test)
