"""Observatory and near-earth-object queries.

``observatories``: (observatory_id, country, amateur 'True'/'False').
``neo``: (neo_id, dimension, already_fallen 'True'/'False').
``observations``: (neo_id, observatory_id, observed_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tessera.operators.filters import from_year
from tessera.operators.ranking import top_one


def country_most_amateurs(observatories: DataFrame) -> DataFrame:
    """The country with the most amateur observatories; ties go to the first name."""
    counts = (
        observatories.where(F.col("amateur") == "True")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_one(counts, "n", F.col("country"), prefer="first")


def relevant_objects(neo: DataFrame) -> DataFrame:
    """Objects not fallen and larger than the mean dimension of all objects, fallen included."""
    mean_dimension = neo.agg(F.avg("dimension")).scalar()
    return neo.where(
        (F.col("already_fallen") == "False") & (F.col("dimension") > mean_dimension)
    ).select("neo_id")


def observations_from(observations: DataFrame, year: int) -> DataFrame:
    """Observations from the first day of ``year`` on."""
    is_date = isinstance(observations.schema["observed_at"].dataType, DateType)
    return observations.where(from_year("observed_at", year, timestamp=not is_date))


def neo_observation_counts(neo: DataFrame, observations: DataFrame, from_year_: int = 2023) -> DataFrame:
    """Observations from ``from_year_`` on per relevant object, most observed first."""
    return (
        observations_from(observations, from_year_)
        .join(relevant_objects(neo), "neo_id", "left_semi")
        .groupBy("neo_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("neo_id"))
    )


def neo_rarely_observed(
    neo: DataFrame, observations: DataFrame, from_year_: int = 2023, fewer_than: int = 10
) -> DataFrame:
    """Relevant objects seen by fewer than ``fewer_than`` observatories, one row per observatory.

    An object never seen in the period gets one row with observatory ``'None'``.
    Relevant objects are left-joined once to their distinct observatories, and
    each object's count of observatories is a window over its own rows (at most
    one per observatory), so observations are read and shuffled a single time.
    An unseen object keeps one row with a null observatory and a count of 0.
    Observations without an observatory are sightings by no observatory and
    are left out.
    """
    seen = (
        observations_from(observations, from_year_)
        .where(F.col("observatory_id").isNotNull())
        .select("neo_id", "observatory_id")
        .distinct()
    )
    pairs = relevant_objects(neo).join(seen, "neo_id", "left")
    n = F.count("observatory_id").over(Window.partitionBy("neo_id"))
    return (
        pairs.withColumn("_n", n)
        .where(F.col("_n") < fewer_than)
        .select(
            "neo_id",
            F.coalesce(F.col("observatory_id").cast("string"), F.lit("None")).alias("observatory_id"),
        )
    )
