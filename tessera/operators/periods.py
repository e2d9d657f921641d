"""Values that hold for a period, looked up by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days of one time bucket: a key's days and periods meet bucket by bucket.
BUCKET_DAYS = 128


def value_on_day(days: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Add ``value`` of the period (``start_date`` to ``end_date``, both included) that holds on ``day``.

    Every row of ``days`` comes back once, with null where no period holds. If
    several do, the one that started last counts, and of those the one with
    the largest value. Periods without a start, an end or a value, and those
    that end before they start, hold on no day.

    Both sides are cut into buckets of some months. A period goes to each
    bucket it touches, a day to one, and a bucket's periods form one row, so
    neither a long history nor overlapping periods multiply rows or gather in
    one task.
    """
    keys = list(keys)
    bucket = f"unix_date({day}) div {BUCKET_DAYS}"
    touched = f"explode(sequence(unix_date(start_date) div {BUCKET_DAYS}, unix_date(end_date) div {BUCKET_DAYS}))"
    sound = periods.where(F.col(value).isNotNull() & (F.col("start_date") <= F.col("end_date")))
    entry = F.struct("start_date", F.col(value).alias("value"), "end_date")
    lists = (
        sound.select(*keys, F.expr(touched).alias("_bucket"), entry.alias("_period"))
        .groupBy(*keys, "_bucket")
        .agg(F.sort_array(F.collect_set("_period"), asc=False).alias("_periods"))
    )
    joined = days.withColumn("_bucket", F.expr(bucket)).join(lists, [*keys, "_bucket"], "left")
    holding = F.filter("_periods", lambda p: (p["start_date"] <= F.col(day)) & (F.col(day) <= p["end_date"]))
    return joined.select(*days.columns, F.get(holding, F.lit(0))["value"].alias(value))
