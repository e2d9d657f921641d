"""Data-centre power queries.

``power``: (dc_id, date, kwh), one row per centre and day. ``centers``:
(dc_id, continent) or just (dc_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import compare_periods
from tessera.operators.filters import in_years
from tessera.operators.ranking import top_on_metrics


def dc_more_high_days(
    power: DataFrame, min_kwh: float = 1000, base: int = 2020, target: int = 2021
) -> DataFrame:
    """Centres with strictly more days at ``>= min_kwh`` in ``target`` than in ``base``."""
    high = power.where((F.col("kwh") >= min_kwh) & in_years("date", [base, target]))
    counts = compare_periods(high, ["dc_id"], F.year("date"), base, target)
    return counts.where(F.col("target") > F.col("base")).select("dc_id")


def dc_widespread_high_dates(
    power: DataFrame, centers: DataFrame, min_kwh: float = 1000, share: float = 0.9
) -> DataFrame:
    """Dates on which at least ``floor(share * number of centres)`` centres were at ``>= min_kwh``."""
    needed = F.floor(centers.agg(F.count(F.lit(1))).scalar() * share)
    per_date = (
        power.where((F.col("kwh") >= min_kwh) & F.col("dc_id").isNotNull())
        .select("date", "dc_id")
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_date.where(F.col("_n") >= needed).select("date")


def dc_leading_continents(power: DataFrame, centers: DataFrame, year: int = 2021) -> DataFrame:
    """Continents with both the most centres reporting in ``year`` and the highest mean yearly total.

    Totals are exact decimals, so the mean compared with its maximum is the
    same value wherever it is computed.
    """
    totals = (
        power.where(in_years("date", [year]))
        .groupBy("dc_id")
        .agg(F.sum(F.col("kwh").cast("decimal(38,18)")).alias("_total"))
    )
    per_continent = (
        totals.join(centers.select("dc_id", "continent"), "dc_id")
        .groupBy("continent")
        .agg(F.count(F.lit(1)).alias("centres"), F.avg("_total").alias("mean"))
    )
    return top_on_metrics(per_continent, ["centres", "mean"], mode="all").select("continent")
