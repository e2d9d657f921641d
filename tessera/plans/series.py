"""Television series queries.

``episodes``: (series_id, season, episode). ``tv_series``: (series_id, genre).
``watched``: (customer_id, series_id, season), one row per episode seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import band_counts
from tessera.operators.joins import covers_all


def series_season_lengths(episodes: DataFrame, long_above: int = 10) -> DataFrame:
    """Per series, seasons with more than ``long_above`` episodes and the other seasons.

    Episodes without a series or a season belong to no season and are left out.
    """
    known = episodes.where(F.col("series_id").isNotNull() & F.col("season").isNotNull())
    per_season = known.groupBy("series_id", "season").agg(F.count(F.lit(1)).alias("_n"))
    return band_counts(
        per_season,
        ["series_id"],
        [("n_long", F.col("_n") > long_above), ("n_short", F.col("_n") <= long_above)],
    )


def series_avg_episodes(episodes: DataFrame, tv_series: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Episodes per season for each series of ``genre``: its episode rows over its distinct seasons.

    Episodes without a season still count as episodes; a null season is not a
    season. A series without any season has no mean (null).
    """
    chosen = tv_series.where(F.col("genre") == genre).select("series_id")
    return (
        episodes.join(chosen, "series_id", "left_semi")
        .groupBy("series_id")
        .agg(F.try_divide(F.count(F.lit(1)), F.count_distinct("season")).alias("avg_episodes"))
    )


def viewers_of_every_season(watched: DataFrame, episodes: DataFrame) -> DataFrame:
    """(series_id, customer_id) pairs where the customer saw an episode of every season."""
    return covers_all(watched, episodes, "series_id", "customer_id", "season")
