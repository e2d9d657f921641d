"""Meeting-scheduling queries.

``meetings``: (meeting_id, duration, organizer_id). ``users``: (user_id,
pricing_plan). ``invitations``: (meeting_id, user_id, accepted 'Yes'/'No').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import band_counts
from tessera.operators.ranking import top_one


def meeting_most_accepted(invitations: DataFrame) -> DataFrame:
    """The meeting with the most ``Yes`` replies; ties go to the last id in text order."""
    counts = (
        invitations.where(F.col("accepted") == "Yes")
        .groupBy("meeting_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_one(counts, "n", F.col("meeting_id").cast("string"), prefer="last")


def _organizers_on_plan(meetings: DataFrame, users: DataFrame, plan: str) -> DataFrame:
    on_plan = users.where(F.col("pricing_plan") == plan).select(
        F.col("user_id").alias("organizer_id")
    )
    return meetings.join(on_plan, "organizer_id", "left_semi")


def organizer_duration_stats(meetings: DataFrame, users: DataFrame, plan: str = "Business") -> DataFrame:
    """Mean, longest and shortest meeting per organiser on ``plan``."""
    return (
        _organizers_on_plan(meetings, users, plan)
        .groupBy(F.col("organizer_id").alias("user_id"))
        .agg(
            F.avg("duration").alias("avg_duration"),
            F.max("duration").alias("max_duration"),
            F.min("duration").alias("min_duration"),
        )
    )


def organizer_meeting_sizes(
    meetings: DataFrame,
    users: DataFrame,
    invitations: DataFrame,
    plan: str = "Business",
    small_below: int = 5,
    large_above: int = 20,
) -> DataFrame:
    """Per organiser on ``plan``, meetings by invitations sent: small, medium and large."""
    invited = invitations.groupBy("meeting_id").agg(F.count(F.lit(1)).alias("_invited"))
    sized = (
        _organizers_on_plan(meetings, users, plan)
        .select("meeting_id", "organizer_id")
        .join(invited, "meeting_id", "left")
        .withColumn("_invited", F.coalesce(F.col("_invited"), F.lit(0)))
        .withColumnRenamed("organizer_id", "user_id")
    )
    n = F.col("_invited")
    return band_counts(
        sized,
        ["user_id"],
        [
            ("n_small", n < small_below),
            ("n_medium", (n >= small_below) & (n <= large_above)),
            ("n_large", n > large_above),
        ],
    )
