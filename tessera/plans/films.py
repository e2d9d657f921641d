"""Film-viewing queries: profiles whose viewing contradicts their liked genres.

``watched``: (user_id, movie_id), one row per view. ``movies``: (movie_id,
genre). ``preferences``: (user_id, genre) liked pairs, possibly repeated.
Views are reduced to one row per (user, genre) with its count right after the
movie lookup, so the join with preferences handles one row per pair instead
of one per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def genre_views(watched: DataFrame, movies: DataFrame, preferences: DataFrame) -> DataFrame:
    """(user_id, genre, views, liked) for every genre a user viewed.

    Views of unknown movies are ignored, and so are views without a user,
    which belong to no profile.
    """
    views = (
        watched.where(F.col("user_id").isNotNull())
        .select("user_id", "movie_id")
        .join(movies.select("movie_id", "genre"), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    liked = preferences.select("user_id", "genre").distinct().withColumn("_liked", F.lit(True))
    return views.join(liked, ["user_id", "genre"], "left").select(
        "user_id", "genre", "views", F.coalesce(F.col("_liked"), F.lit(False)).alias("liked")
    )


def _misleading(per_genre: DataFrame, threshold: float) -> DataFrame:
    per_user = per_genre.groupBy("user_id").agg(
        F.sum("views").alias("_views"),
        F.coalesce(F.sum(F.when(~F.col("liked"), F.col("views"))), F.lit(0)).alias("_outside"),
    )
    return per_user.where(F.col("_outside") > F.col("_views") * threshold).select("user_id")


def misleading_profiles(
    watched: DataFrame, movies: DataFrame, preferences: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Users whose views outside their liked genres exceed ``threshold`` of all their views."""
    return _misleading(genre_views(watched, movies, preferences), threshold)


def misleading_genres(
    watched: DataFrame,
    movies: DataFrame,
    preferences: DataFrame,
    threshold: float = 0.5,
    min_views: int = 5,
) -> DataFrame:
    """For misleading users, the unliked genres they viewed at least ``min_views`` times."""
    per_genre = genre_views(watched, movies, preferences)
    # Per-user totals as windows over the user's genre rows (one per genre
    # viewed), so the views are computed once for both the test and the output.
    user = Window.partitionBy("user_id")
    total = F.sum("views").over(user)
    outside = F.sum(F.when(~F.col("liked"), F.col("views")).otherwise(F.lit(0))).over(user)
    return (
        per_genre.withColumn("_total", total)
        .withColumn("_outside", outside)
        .where(
            (F.col("_outside") > F.col("_total") * threshold)
            & ~F.col("liked")
            & (F.col("views") >= min_views)
        )
        .select("user_id", "genre")
    )
