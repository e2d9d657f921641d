"""Bike-sharing queries over station states sampled every 15 minutes.

Input ``readings``: (station_id, reading_date, hour, minute, bikes, free_slots);
rows equal in (station_id, reading_date, hour, minute) are copies of one
reading, so they are deduplicated on that key before anything is counted.
``neighbors``: (station_id, neighbors array<bigint>).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import minute_of_epoch, time_slot
from tessera.operators.aggregates import first_copy, group_share
from tessera.operators.joins import all_neighbors_match
from tessera.operators.ranking import top_per_group
from tessera.operators.windows import sliding_windows, strictly_monotone
from tessera.plans._output import emit_lines
from tessera.sources.tables import load

INSTANT = ["reading_date", "hour", "minute"]
READING_KEY = ["station_id", *INSTANT]


def _distinct_readings(readings: DataFrame, value: str) -> DataFrame:
    return first_copy(readings.where(F.col(value).isNotNull()), READING_KEY)


def station_critical_share(
    readings: DataFrame, min_free: int = 3, share: float = 0.8
) -> DataFrame:
    """Stations whose share of readings with ``free_slots < min_free`` exceeds ``share``.

    Sorted by share descending, then station_id ascending.
    """
    shares = group_share(
        _distinct_readings(readings, "free_slots"), ["station_id"], F.col("free_slots") < min_free
    )
    return shares.where(F.col("share") > share).orderBy(F.desc("share"), F.asc("station_id"))


def station_slot_critical_share(
    readings: DataFrame, min_free: int = 3, share: float = 0.8, width: int = 4
) -> DataFrame:
    """Critical share per (time slot, station), pooled over all dates and minutes."""
    slotted = _distinct_readings(readings, "free_slots").withColumn(
        "slot", time_slot(F.col("hour"), width)
    )
    shares = group_share(slotted, ["slot", "station_id"], F.col("free_slots") < min_free)
    return shares.where(F.col("share") > share).orderBy(
        F.desc("share"), F.asc("slot"), F.asc("station_id")
    )


def station_full_with_neighbors(readings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Full readings (``free_slots = 0``) of stations whose listed neighbours are all full then.

    A station missing from ``neighbors`` or with an empty list never qualifies;
    a repeated input reading is returned once per occurrence.
    """
    edges = neighbors.select("station_id", F.explode("neighbors").alias("neighbor_id"))
    cols = ["station_id", *INSTANT, "bikes", "free_slots"]
    return all_neighbors_match(
        readings.select(*cols), edges, "station_id", "neighbor_id", INSTANT, F.col("free_slots") == 0
    )


def station_neighbor_pressure(readings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """For every instant a station is full, how many of its listed neighbours are full too.

    One row per full (station, instant) of a station with a non-empty
    neighbour list: n_neighbors distinct listed neighbours, n_full_neighbors
    of them full at that instant, and their share. A low share means nearby
    stations can still take bikes; a share of 1 means no relief nearby.
    Each station also watches itself, so a single join of the full instants
    with the watched stations tells both whether it is full and how many of its
    neighbours are; the work grows with full instants times neighbours.
    """
    full = readings.where(F.col("free_slots") == 0).select("station_id", *INSTANT).distinct()
    listed = neighbors.groupBy("station_id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbors"))).alias("listed")
    )
    watched = listed.where(F.size("listed") > 0).select(
        "station_id",
        F.size("listed").cast("bigint").alias("n_neighbors"),
        "listed",
        F.explode(F.array_union("listed", F.array("station_id"))).alias("neighbor_id"),
    ).withColumn("is_listed", F.array_contains("listed", F.col("neighbor_id"))).drop("listed")
    return (
        full.withColumnRenamed("station_id", "neighbor_id")
        .join(watched, "neighbor_id")
        .groupBy("station_id", *INSTANT)
        .agg(
            F.max("n_neighbors").alias("n_neighbors"),
            F.count_if("is_listed").alias("n_full_neighbors"),
            F.bool_or(F.col("neighbor_id") == F.col("station_id")).alias("is_full"),
        )
        .where("is_full")
        .select(*READING_KEY, "n_neighbors", "n_full_neighbors")
        .withColumn("share", F.col("n_full_neighbors") / F.col("n_neighbors"))
    )


def station_emptying_windows(readings: DataFrame, size: int = 3, step_minutes: int = 15) -> DataFrame:
    """Windows of ``size`` readings ``step_minutes`` apart in which bikes strictly fall.

    The instant is counted in minutes since 1970-01-01, so a window may cross
    midnight. One row per window: its start (date, hour, minute) and the bikes.
    Copies of a reading carry the same bikes, so the per-position maximum of
    the window grouping already counts them once and no separate
    deduplication shuffle is needed.
    """
    timed = readings.where(F.col("bikes").isNotNull()).select(
        "station_id", minute_of_epoch(F.col("reading_date"), F.col("hour"), F.col("minute")).alias("t"),
        "bikes",
    )
    windows = sliding_windows(timed, ["station_id"], "t", "bikes", size, step_minutes, name="bikes")
    falling = windows.where(strictly_monotone(F.col("bikes"), rising=False))
    start: Column = F.col("t")
    return falling.select(
        "station_id",
        F.date_from_unix_date(F.floor(start / 1440).cast("int")).alias("reading_date"),
        F.floor(F.pmod(start, 1440) / 60).cast("int").alias("hour"),
        F.pmod(start, 60).cast("int").alias("minute"),
        "bikes",
    )


def station_busiest_slots(readings: DataFrame, width: int = 4) -> DataFrame:
    """Per station, the time slots with the most full readings (``free_slots = 0``); ties kept.

    Each reading counts once; stations that were never full are absent.
    """
    full = _distinct_readings(readings, "free_slots").where(F.col("free_slots") == 0)
    per_slot = full.groupBy("station_id", time_slot(F.col("hour"), width).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_full")
    )
    return top_per_group(per_slot, ["station_id"], "n_full").select("station_id", "slot", "n_full")


def station_full_spells(readings: DataFrame) -> DataFrame:
    """Per station, how often it fills up and its longest unbroken full spell.

    A spell is a run of full readings at instants 15 minutes apart, also past
    midnight. ``longest`` is its number of readings; the first instant is that
    of the earliest longest spell. Stations that were never full are left out.
    """
    full = first_copy(readings.where(F.col("free_slots") == 0), ["station_id", "reading_date", "hour", "minute"])
    at = full.select("station_id", minute_of_epoch(F.col("reading_date"), F.col("hour"), F.col("minute")).alias("at"))
    # Within a spell the time grows by 15 minutes per reading, so this stays the same.
    spell = F.col("at") - 15 * F.row_number().over(Window.partitionBy("station_id").orderBy("at"))
    spells = at.withColumn("_spell", spell).groupBy("station_id", "_spell").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"))
    best = F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("best")
    start = -F.col("best.before")
    return spells.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_spells"), best).select(
        "station_id",
        "n_spells",
        F.col("best.n").alias("longest"),
        F.date_from_unix_date(F.floor(start / 1440).cast("int")).alias("reading_date"),
        F.floor(F.pmod(start, F.lit(1440)) / 60).cast("int").alias("hour"),
        F.pmod(start, F.lit(60)).cast("int").alias("minute"),
    )


def run_station_critical_share(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(station_critical_share(load(spark, data_dir, "station_readings")), out)


def run_station_slot_critical_share(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(station_slot_critical_share(load(spark, data_dir, "station_readings")), out)


def run_station_full_with_neighbors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = station_full_with_neighbors(
        load(spark, data_dir, "station_readings"), load(spark, data_dir, "station_neighbors")
    )
    return emit_lines(result, out)


def run_station_emptying_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_emptying_windows(load(spark, data_dir, "station_readings"))


def run_station_neighbor_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_neighbor_pressure(
        load(spark, data_dir, "station_readings"), load(spark, data_dir, "station_neighbors")
    )


def run_station_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_full_spells(load(spark, data_dir, "station_readings"))


def run_station_busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_busiest_slots(load(spark, data_dir, "station_readings"))


STATION_CRITICAL_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, reading_date, hour, minute, free_slots
  FROM station_readings WHERE free_slots IS NOT NULL
)
SELECT station_id, count_if(free_slots < 3) / count(*) AS share
FROM r GROUP BY station_id HAVING share > 0.8
ORDER BY share DESC, station_id
"""

STATION_SLOT_CRITICAL_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, reading_date, hour, minute, free_slots
  FROM station_readings WHERE free_slots IS NOT NULL
)
SELECT 'ts[' || (hour - hour % 4) || '-' || (hour - hour % 4 + 3) || ']' AS slot,
       station_id, count_if(free_slots < 3) / count(*) AS share
FROM r GROUP BY slot, station_id HAVING share > 0.8
ORDER BY share DESC, slot, station_id
"""

STATION_FULL_WITH_NEIGHBORS_SQL = """
WITH full_at AS (
  SELECT DISTINCT station_id, reading_date, hour, minute
  FROM station_readings WHERE free_slots = 0
),
edges AS (
  SELECT station_id, unnest(neighbors) AS neighbor_id FROM station_neighbors
)
SELECT r.station_id, r.reading_date, r.hour, r.minute, r.bikes, r.free_slots
FROM station_readings r
WHERE r.free_slots = 0
  AND EXISTS (SELECT 1 FROM edges e WHERE e.station_id = r.station_id)
  AND NOT EXISTS (
    SELECT 1 FROM edges e
    WHERE e.station_id = r.station_id
      AND NOT EXISTS (
        SELECT 1 FROM full_at f
        WHERE f.station_id = e.neighbor_id AND f.reading_date = r.reading_date
          AND f.hour = r.hour AND f.minute = r.minute))
"""

STATION_EMPTYING_WINDOWS_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, reading_date, hour, minute, bikes,
         date_diff('day', DATE '1970-01-01', reading_date) * 1440 + hour * 60 + minute AS t
  FROM station_readings WHERE bikes IS NOT NULL
)
SELECT a.station_id, a.reading_date, a.hour, a.minute, [a.bikes, b.bikes, c.bikes] AS bikes
FROM r a
JOIN r b ON b.station_id = a.station_id AND b.t = a.t + 15
JOIN r c ON c.station_id = a.station_id AND c.t = a.t + 30
WHERE a.bikes > b.bikes AND b.bikes > c.bikes
"""

STATION_BUSIEST_SLOTS_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, reading_date, hour, minute
  FROM station_readings WHERE free_slots = 0
),
c AS (
  SELECT station_id, 'ts[' || (hour - hour % 4) || '-' || (hour - hour % 4 + 3) || ']' AS slot,
         CAST(count(*) AS BIGINT) AS n_full
  FROM r GROUP BY 1, 2
)
SELECT station_id, slot, n_full FROM c
WHERE (station_id, n_full) IN (SELECT (station_id, max(n_full)) FROM c GROUP BY station_id)
"""

STATION_NEIGHBOR_PRESSURE_SQL = """
WITH full_at AS (
  SELECT DISTINCT station_id, reading_date, hour, minute FROM station_readings WHERE free_slots = 0
),
edges AS (SELECT DISTINCT station_id, unnest(neighbors) AS neighbor_id FROM station_neighbors),
deg AS (SELECT station_id, count(*) AS n FROM edges GROUP BY station_id)
SELECT f.station_id, f.reading_date, f.hour, f.minute, CAST(d.n AS BIGINT) AS n_neighbors,
       CAST((SELECT count(*) FROM edges e JOIN full_at g
             ON g.station_id = e.neighbor_id AND g.reading_date = f.reading_date
            AND g.hour = f.hour AND g.minute = f.minute
             WHERE e.station_id = f.station_id) AS BIGINT) AS n_full_neighbors,
       CAST((SELECT count(*) FROM edges e JOIN full_at g
             ON g.station_id = e.neighbor_id AND g.reading_date = f.reading_date
            AND g.hour = f.hour AND g.minute = f.minute
             WHERE e.station_id = f.station_id) AS DOUBLE) / d.n AS share
FROM full_at f JOIN deg d ON d.station_id = f.station_id
"""

STATION_FULL_SPELLS_SQL = """
WITH f AS (
  SELECT DISTINCT station_id, CAST(reading_date AS TIMESTAMP) + to_minutes(CAST(hour * 60 + minute AS INTEGER)) AS instant
  FROM station_readings WHERE free_slots = 0
),
g AS (SELECT station_id, instant, instant - to_minutes(CAST(15 * row_number() OVER (PARTITION BY station_id ORDER BY instant) AS INTEGER)) AS spell FROM f),
s AS (SELECT station_id, spell, count(*) AS n, min(instant) AS instant FROM g GROUP BY 1, 2),
r AS (SELECT *, count(*) OVER (PARTITION BY station_id) AS n_spells,
             row_number() OVER (PARTITION BY station_id ORDER BY n DESC, instant) AS k FROM s)
SELECT station_id, n_spells, n AS longest, CAST(instant AS DATE) AS reading_date,
       CAST(hour(instant) AS INTEGER) AS hour, CAST(minute(instant) AS INTEGER) AS minute FROM r WHERE k = 1
"""
