"""Grouped aggregations shared by the queries.

All of them are single ``groupBy().agg()`` calls or short chains of them, so
Spark runs a partial aggregation on each map partition before the shuffle.
That map-side combine is what keeps a hot key (one sensor, user or item that
holds a large share of the rows) from landing whole in one reduce task: the
reducer for that key receives one partial row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def first_copy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key for tables whose rows equal in ``keys`` are exact copies.

    Rows are dealt by the whole key, so an id that many rows share, or that
    they lack, is spread over tasks, and later steps group partial results.
    """
    return df.dropDuplicates(list(keys))


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    base: int,
    target: int,
    value: Column | None = None,
    names: tuple[str, str] = ("base", "target"),
) -> DataFrame:
    """Counts (or sums of ``value``) for two periods side by side; a missing period is 0."""
    if value is None:
        base_agg = F.count_if(period == base)
        target_agg = F.count_if(period == target)
    else:
        base_agg = F.coalesce(F.sum(F.when(period == base, value)), F.lit(0))
        target_agg = F.coalesce(F.sum(F.when(period == target, value)), F.lit(0))
    return df.groupBy(*keys).agg(base_agg.alias(names[0]), target_agg.alias(names[1]))


def group_share(df: DataFrame, keys: Sequence[str], cond: Column, name: str = "share") -> DataFrame:
    """Fraction of each group's rows meeting ``cond``, in one pass."""
    return df.groupBy(*keys).agg((F.count_if(cond) / F.count(F.lit(1))).alias(name))


def band_counts(
    df: DataFrame, keys: Sequence[str], bands: Sequence[tuple[str, Column]]
) -> DataFrame:
    """One count column per named band condition, per group."""
    return df.groupBy(*keys).agg(*[F.count_if(cond).alias(name) for name, cond in bands])


def count_with_zeros(
    domain: DataFrame, counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Counts for every key of ``domain``; keys without a count get 0."""
    return (
        domain.select(*keys)
        .distinct()
        .join(counts, list(keys), "left")
        .select(*keys, F.coalesce(F.col(count_col), F.lit(0).cast("bigint")).alias(count_col))
    )


def avg_group_size(
    df: DataFrame, outer: Sequence[str], inner: Sequence[str], name: str = "avg_size"
) -> DataFrame:
    """Mean number of rows per inner group, per outer group."""
    sizes = df.groupBy(*outer, *inner).count()
    return sizes.groupBy(*outer).agg(F.avg("count").alias(name))


def sorted_values_with_repeats(
    df: DataFrame, keys: Sequence[str], value: str, cond: Column | None = None, name: str = "values"
) -> DataFrame:
    """Per key, the ascending list of ``value`` over the rows meeting ``cond``.

    A value held by several rows appears that many times. The rows are first
    counted per (key, value), so the shuffle carries one row per distinct value
    instead of one per input row; the list is rebuilt from the counts after it.
    With ``cond`` every key of ``df`` gets a row, with an empty list when no row
    qualifies.
    """
    hit = F.lit(True) if cond is None else cond
    per_value = df.groupBy(*keys, value).agg(F.count_if(hit).alias("_n"))
    value_type = df.schema[value].dataType
    entry = F.when(F.col("_n") > 0, F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    grouped = per_value.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    expanded = F.flatten(
        F.transform(F.col("_entries"), lambda e: F.array_repeat(e["v"], e["n"].cast("int")))
    )
    return grouped.select(
        *keys, F.coalesce(expanded, F.array().cast(ArrayType(value_type))).alias(name)
    )
