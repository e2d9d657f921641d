"""Air-quality queries over PM10 sensor readings.

Input ``readings``: (sensor_id string, reading_date date, pm10 double). A null
pm10 is no reading; every other value counts as stored, including the fault
code -1.0, and repeated rows count once per occurrence. A reading is critical
when pm10 is strictly above the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import sorted_values_with_repeats
from tessera.operators.ranking import top_with_ties
from tessera.plans._output import emit_key_value, emit_lines
from tessera.sources.tables import load


def sensor_max(readings: DataFrame) -> DataFrame:
    """One row: the highest pm10 (null when there is no reading)."""
    return readings.agg(F.max("pm10").alias("max_pm10"))


def sensor_top_values(readings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest pm10 values, one row per reading, descending."""
    return readings.where(F.col("pm10").isNotNull()).select("pm10").orderBy(F.desc("pm10")).limit(k)


def sensor_max_readings(readings: DataFrame) -> DataFrame:
    """Every reading at the overall maximum; ties and repeats kept."""
    return top_with_ties(readings.select("sensor_id", "reading_date", "pm10"), "pm10")


def sensor_max_dates(readings: DataFrame) -> DataFrame:
    """Distinct dates of the readings at the overall maximum."""
    return sensor_max_readings(readings).select("reading_date").distinct()


def sensor_mean(readings: DataFrame) -> DataFrame:
    """One row: the mean pm10 over all non-null readings."""
    return readings.agg(F.avg("pm10").alias("avg_pm10"))


def sensor_max_by_sensor(readings: DataFrame) -> DataFrame:
    """Highest pm10 per sensor that has a non-null reading."""
    return (
        readings.where(F.col("pm10").isNotNull())
        .groupBy("sensor_id")
        .agg(F.max("pm10").alias("max_pm10"))
    )


def _critical_counts(readings: DataFrame, limit: float) -> DataFrame:
    return readings.where(F.col("pm10") > limit).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def sensor_repeat_critical(readings: DataFrame, limit: float = 50, min_count: int = 2) -> DataFrame:
    """Sensors with at least ``min_count`` critical readings, with that count."""
    return _critical_counts(readings, limit).where(F.col("n") >= min_count)


def sensor_critical_dates(readings: DataFrame, limit: float = 50) -> DataFrame:
    """Ascending dates of critical readings (one entry per reading), per sensor that has any."""
    critical = readings.where(F.col("pm10") > limit)
    return sorted_values_with_repeats(critical, ["sensor_id"], "reading_date", name="dates")


def sensor_critical_dates_all(readings: DataFrame, limit: float = 50) -> DataFrame:
    """As ``sensor_critical_dates`` with an empty list for every other sensor."""
    return sorted_values_with_repeats(
        readings, ["sensor_id"], "reading_date", cond=F.col("pm10") > limit, name="dates"
    )


def sensor_critical_ranking(readings: DataFrame, limit: float = 50) -> DataFrame:
    """Critical-reading counts per sensor, by count descending then sensor ascending."""
    return _critical_counts(readings, limit).orderBy(F.desc("n"), F.asc("sensor_id"))


def sensor_top_critical(readings: DataFrame, limit: float = 50, k: int = 1) -> DataFrame:
    """The first ``k`` rows of the critical ranking."""
    return sensor_critical_ranking(readings, limit).limit(k)


def sensor_monthly_exceedances(readings: DataFrame, limit: float = 50) -> DataFrame:
    """Per sensor and month, the number of distinct days with a reading above ``limit``.

    Air-quality rules cap exceedance days per year, so a day with several
    critical readings counts once. Months without such a day are absent.
    """
    days = readings.where(F.col("pm10") > limit).select("sensor_id", "reading_date").distinct()
    return days.groupBy("sensor_id", F.trunc("reading_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days")
    )


# Entry points over a folder of Parquet tables; ``out`` optionally receives the
# result as text lines.


def run_sensor_max(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_lines(sensor_max(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_top_values(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return sensor_top_values(load(spark, data_dir, "sensor_readings"), k)


def run_sensor_max_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_lines(sensor_max_readings(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_max_dates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_lines(sensor_max_dates(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_mean(load(spark, data_dir, "sensor_readings"))


def run_sensor_max_by_sensor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(sensor_max_by_sensor(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_repeat_critical(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(sensor_repeat_critical(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_critical_dates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(sensor_critical_dates(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_critical_dates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_critical_dates_all(load(spark, data_dir, "sensor_readings"))


def run_sensor_critical_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(sensor_critical_ranking(load(spark, data_dir, "sensor_readings")), out)


def run_sensor_top_critical(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return sensor_top_critical(load(spark, data_dir, "sensor_readings"), k=k)


def run_sensor_monthly_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_monthly_exceedances(load(spark, data_dir, "sensor_readings"))


def run_sensor_max_by_sensor_kv(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Maximum per sensor written as ``sensor_id<TAB>max_pm10`` lines."""
    result = sensor_max_by_sensor(load(spark, data_dir, "sensor_readings"))
    return emit_key_value(result, out, "sensor_id", ["max_pm10"])


# Reference SQL (DuckDB dialect) over tables registered under their own names.

SENSOR_MAX_SQL = "SELECT max(pm10) AS max_pm10 FROM sensor_readings"

SENSOR_TOP_VALUES_SQL = """
SELECT pm10 FROM sensor_readings WHERE pm10 IS NOT NULL ORDER BY pm10 DESC LIMIT 3
"""

SENSOR_MAX_READINGS_SQL = """
SELECT sensor_id, reading_date, pm10 FROM sensor_readings
WHERE pm10 = (SELECT max(pm10) FROM sensor_readings)
"""

SENSOR_MAX_DATES_SQL = """
SELECT DISTINCT reading_date FROM sensor_readings
WHERE pm10 = (SELECT max(pm10) FROM sensor_readings)
"""

SENSOR_MEAN_SQL = "SELECT avg(pm10) AS avg_pm10 FROM sensor_readings"

SENSOR_MAX_BY_SENSOR_SQL = """
SELECT sensor_id, max(pm10) AS max_pm10 FROM sensor_readings
WHERE pm10 IS NOT NULL GROUP BY sensor_id
"""

SENSOR_REPEAT_CRITICAL_SQL = """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS n FROM sensor_readings
WHERE pm10 > 50 GROUP BY sensor_id HAVING count(*) >= 2
"""

SENSOR_CRITICAL_DATES_SQL = """
SELECT sensor_id, list_sort(list(reading_date)) AS dates FROM sensor_readings
WHERE pm10 > 50 GROUP BY sensor_id
"""

SENSOR_CRITICAL_DATES_ALL_SQL = """
SELECT s.sensor_id, coalesce(c.dates, CAST([] AS DATE[])) AS dates
FROM (SELECT DISTINCT sensor_id FROM sensor_readings) s
LEFT JOIN (
  SELECT sensor_id, list_sort(list(reading_date)) AS dates FROM sensor_readings
  WHERE pm10 > 50 GROUP BY sensor_id
) c ON c.sensor_id = s.sensor_id
"""

SENSOR_CRITICAL_RANKING_SQL = """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS n FROM sensor_readings
WHERE pm10 > 50 GROUP BY sensor_id ORDER BY n DESC, sensor_id
"""

SENSOR_TOP_CRITICAL_SQL = """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS n FROM sensor_readings
WHERE pm10 > 50 GROUP BY sensor_id ORDER BY n DESC, sensor_id LIMIT 1
"""

SENSOR_MONTHLY_EXCEEDANCES_SQL = """
SELECT sensor_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
       CAST(count(DISTINCT reading_date) AS BIGINT) AS n_days
FROM sensor_readings WHERE pm10 > 50 GROUP BY 1, 2
"""
