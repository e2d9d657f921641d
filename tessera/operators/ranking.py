"""Maxima, ties and top-k.

Global maxima are computed as scalar subqueries (``df.agg(...).scalar()``),
never as ``max().over()`` without a partition key, which would pull every
row into a single task. Per-group maxima use ``rank() == 1``; Spark rewrites
that filter into a ``WindowGroupLimit`` on both sides of the shuffle, so only
each partition's tied leaders are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Every row that ties for its group's largest ``metric``."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc())
    return df.where(F.col(metric).isNotNull()).withColumn("_rank", F.rank().over(w)).where(
        F.col("_rank") == 1
    ).drop("_rank")


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the global maximum (nulls never match)."""
    peak = df.agg(F.max(metric)).scalar()
    return df.where(F.col(metric) == peak)


def top_one(df: DataFrame, metric: str, key: Column, prefer: str = "first") -> DataFrame:
    """The single row with the largest ``metric``; ties go to the first or last ``key``."""
    order_key = key.asc() if prefer == "first" else key.desc()
    return df.orderBy(F.col(metric).desc(), order_key).limit(1)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows in ``order``; ties at the cut are decided by that order."""
    return df.orderBy(*order).limit(k)


def top_on_metrics(df: DataFrame, metrics: Sequence[str], mode: str = "all") -> DataFrame:
    """Rows at the maximum of all (``mode='all'``) or any (``'any'``) of ``metrics``.

    All maxima come from one scalar subquery returning a struct, so ``df`` is
    aggregated once for them however many metrics there are; a metric whose
    maximum is undefined (no rows) counts as 0.
    """
    peaks = df.agg(F.struct(*[F.max(m).alias(m) for m in metrics]).alias("_peaks")).scalar()
    tests = [F.col(m) == F.coalesce(peaks.getField(m), F.lit(0)) for m in metrics]
    combine = (lambda a, b: a & b) if mode == "all" else (lambda a, b: a | b)
    return df.where(reduce(combine, tests))
