"""Housing and household energy queries.

``houses``: (house_id, city, country, size_sqm, year_built). ``power``: daily
meter readings (house_id, reading_date, kwh); rows equal in (house_id,
reading_date) are copies, a null kwh counts as 0, and readings of houses
missing from ``houses`` are ignored wherever houses are consulted. Sums are
exact decimals (see ``exact_kwh``), so thresholds and comparisons between
years do not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_kwh
from tessera.operators.aggregates import avg_group_size, count_with_zeros, first_copy
from tessera.operators.filters import in_years
from tessera.operators.ranking import top_one
from tessera.operators.windows import period_change
from tessera.plans._output import emit_key_value, emit_lines
from tessera.sources.tables import load
from tessera.sources.text import read_text_table

DAY_KEY = ["house_id", "reading_date"]


def _daily(power: DataFrame, years: list[int] | None = None) -> DataFrame:
    rows = power if years is None else power.where(in_years("reading_date", years))
    return first_copy(rows, DAY_KEY).select("house_id", "reading_date", exact_kwh(F.col("kwh")).alias("kwh"))


def _house_totals(power: DataFrame, year: int) -> DataFrame:
    return _daily(power, [year]).groupBy("house_id").agg(F.sum("kwh").alias("total"))


def city_most_small_houses(houses: DataFrame, below_sqm: float = 60) -> DataFrame:
    """The city (by name alone) with the most houses under ``below_sqm``; ties go to the first name."""
    counts = (
        houses.where(F.col("size_sqm") < below_sqm)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_one(counts, "n", F.col("city"), prefer="first")


def countries_without_heavy_users(
    houses: DataFrame, power: DataFrame, year: int = 2022, max_daily: float = 30
) -> DataFrame:
    """Countries with no house whose ``year`` total divided by 365 exceeds ``max_daily``."""
    heavy = _house_totals(power, year).where(F.col("total") > max_daily * 365)
    heavy_countries = houses.join(heavy, "house_id", "left_semi").select("country")
    return houses.select("country").distinct().join(heavy_countries, "country", "left_anti")


def heavy_cities_per_country(
    houses: DataFrame,
    power: DataFrame,
    year: int = 2021,
    kwh_over: float = 10000,
    houses_over: int = 500,
) -> DataFrame:
    """Per country, cities (country, city) with more than ``houses_over`` heavy houses; 0 included."""
    heavy = _house_totals(power, year).where(F.col("total") > kwh_over)
    cities = (
        houses.join(heavy, "house_id", "left_semi")
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("_heavy"))
        .where(F.col("_heavy") > houses_over)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_cities"))
    )
    return count_with_zeros(houses, cities, ["country"], "n_cities")


def countries_with_large_cities(houses: DataFrame, avg_over: float = 3) -> DataFrame:
    """Countries whose mean number of houses per (country, city) exceeds ``avg_over``."""
    return avg_group_size(houses, ["country"], ["city"], "avg_houses").where(
        F.col("avg_houses") > avg_over
    )


def houses_rising_quarters(
    houses: DataFrame,
    power: DataFrame,
    base: int = 2021,
    target: int = 2022,
    min_quarters: int = 3,
) -> DataFrame:
    """Houses using more than in the same quarter of ``base`` in at least ``min_quarters`` quarters."""
    year = F.year("reading_date")
    per_quarter = (
        _daily(power, [base, target])
        .groupBy("house_id", F.quarter("reading_date").alias("quarter"))
        .agg(
            F.coalesce(F.sum(F.when(year == base, F.col("kwh"))), F.lit(0)).alias("_base"),
            F.coalesce(F.sum(F.when(year == target, F.col("kwh"))), F.lit(0)).alias("_target"),
        )
    )
    rising = (
        per_quarter.groupBy("house_id")
        .agg(F.count_if(F.col("_target") > F.col("_base")).alias("_rising"))
        .where(F.col("_rising") >= min_quarters)
    )
    return houses.join(rising, "house_id", "left_semi").select("house_id", "city")


def _yearly(power: DataFrame) -> DataFrame:
    return (
        _daily(power)
        .groupBy("house_id", F.year("reading_date").alias("year"))
        .agg(F.sum("kwh").alias("kwh"))
    )


def cities_few_decreases(houses: DataFrame, power: DataFrame, max_houses: int = 2) -> DataFrame:
    """Cities (by name) with at most ``max_houses`` houses whose yearly total ever fell; 0 included."""
    fell = (
        period_change(_yearly(power), ["house_id"], "year", "kwh")
        .where(F.col("change") < 0)
        .select("house_id")
        .distinct()
    )
    per_city = (
        houses.join(fell, "house_id", "left_semi")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return count_with_zeros(houses, per_city, ["city"], "_n").where(
        F.col("_n") <= max_houses
    ).select("city")


def house_power_compare_years(power: DataFrame, base: int = 2021, target: int = 2022) -> DataFrame:
    """Per house of ``power``, its totals in ``base`` and ``target`` side by side (0 if none)."""
    year = F.year("reading_date")
    return (
        _daily(power)
        .groupBy("house_id")
        .agg(
            F.coalesce(F.sum(F.when(year == base, F.col("kwh"))), F.lit(0)).cast("double").alias("base_kwh"),
            F.coalesce(F.sum(F.when(year == target, F.col("kwh"))), F.lit(0)).cast("double").alias("target_kwh"),
        )
    )


def house_power_yearly_change(power: DataFrame) -> DataFrame:
    """Yearly total per house and its change from the immediately preceding year."""
    return period_change(_yearly(power), ["house_id"], "year", "kwh").select(
        "house_id",
        "year",
        F.col("kwh").cast("double").alias("kwh"),
        F.col("change").cast("double").alias("change"),
    )


def house_monthly_stats(power: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of the non-null daily readings per house and month."""
    daily = first_copy(power.where(F.col("kwh").isNotNull()), DAY_KEY)
    return daily.groupBy("house_id", F.trunc("reading_date", "month").alias("month")).agg(
        F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh"), F.avg("kwh").alias("avg_kwh")
    )


def house_power_gaps(power: DataFrame) -> DataFrame:
    """Per house, its first and last reading day and the days missing in between.

    Yearly totals silently shrink when meter days are missing; this shows, per
    house, how many days between its first and last reading have no row.
    """
    days = first_copy(power.select("house_id", "reading_date"), DAY_KEY)
    return days.groupBy("house_id").agg(
        F.min("reading_date").alias("first_day"),
        F.max("reading_date").alias("last_day"),
        (
            F.datediff(F.max("reading_date"), F.min("reading_date")) + 1 - F.count(F.lit(1))
        ).cast("bigint").alias("missing_days"),
    )


def run_city_most_small_houses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_key_value(city_most_small_houses(load(spark, data_dir, "houses")), out, "city", ["n"])


def run_city_most_small_houses_from_text(
    spark: SparkSession, houses_path: str, out: str | None = None
) -> DataFrame:
    """As ``run_city_most_small_houses`` over houses stored as comma-separated text."""
    result = city_most_small_houses(read_text_table(spark, houses_path, "houses"))
    return emit_key_value(result, out, "city", ["n"])


def run_countries_without_heavy_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = countries_without_heavy_users(
        load(spark, data_dir, "houses"), load(spark, data_dir, "house_power")
    )
    return emit_lines(result, out)


def run_heavy_cities_per_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = heavy_cities_per_country(
        load(spark, data_dir, "houses"), load(spark, data_dir, "house_power")
    )
    return emit_lines(result, out)


def run_countries_with_large_cities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = countries_with_large_cities(load(spark, data_dir, "houses"))
    return emit_key_value(result, out, "country", ["avg_houses"])


def run_countries_with_large_cities_from_text(
    spark: SparkSession, houses_path: str, out: str | None = None
) -> DataFrame:
    """As ``run_countries_with_large_cities`` over houses stored as comma-separated text."""
    result = countries_with_large_cities(read_text_table(spark, houses_path, "houses"))
    return emit_key_value(result, out, "country", ["avg_houses"])


def run_houses_rising_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return houses_rising_quarters(load(spark, data_dir, "houses"), load(spark, data_dir, "house_power"))


def run_cities_few_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_few_decreases(load(spark, data_dir, "houses"), load(spark, data_dir, "house_power"))


def run_house_power_compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_power_compare_years(load(spark, data_dir, "house_power"))


def run_house_power_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_power_yearly_change(load(spark, data_dir, "house_power"))


def run_house_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_monthly_stats(load(spark, data_dir, "house_power"))


def run_house_power_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_power_gaps(load(spark, data_dir, "house_power"))


_DAILY_SQL = """
SELECT DISTINCT house_id, reading_date, CAST(coalesce(kwh, 0) AS DECIMAL(28, 6)) AS kwh
FROM house_power
"""

CITY_MOST_SMALL_HOUSES_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS n FROM houses WHERE size_sqm < 60
GROUP BY city ORDER BY n DESC, city LIMIT 1
"""

COUNTRIES_WITHOUT_HEAVY_USERS_SQL = f"""
WITH d AS ({_DAILY_SQL}),
t AS (SELECT house_id, sum(kwh) AS total FROM d WHERE year(reading_date) = 2022 GROUP BY house_id),
heavy AS (SELECT DISTINCT h.country FROM houses h JOIN t ON t.house_id = h.house_id WHERE t.total / 365 > 30)
SELECT DISTINCT country FROM houses WHERE country NOT IN (SELECT country FROM heavy)
"""

HEAVY_CITIES_PER_COUNTRY_SQL = f"""
WITH d AS ({_DAILY_SQL}),
t AS (SELECT house_id, sum(kwh) AS total FROM d WHERE year(reading_date) = 2021 GROUP BY house_id),
hh AS (SELECT h.country, h.city FROM houses h JOIN t ON t.house_id = h.house_id WHERE t.total > 10000),
c AS (SELECT country, count(*) AS n FROM (
        SELECT country, city FROM hh GROUP BY country, city HAVING count(*) > 500) GROUP BY country)
SELECT d.country, CAST(coalesce(c.n, 0) AS BIGINT) AS n_cities
FROM (SELECT DISTINCT country FROM houses) d LEFT JOIN c ON c.country = d.country
"""

COUNTRIES_WITH_LARGE_CITIES_SQL = """
SELECT country, avg(n) AS avg_houses
FROM (SELECT country, city, count(*) AS n FROM houses GROUP BY country, city)
GROUP BY country HAVING avg(n) > 3
"""

HOUSES_RISING_QUARTERS_SQL = f"""
WITH d AS ({_DAILY_SQL}),
q AS (
  SELECT house_id, quarter(reading_date) AS q,
         sum(CASE WHEN year(reading_date) = 2021 THEN kwh ELSE 0 END) AS b,
         sum(CASE WHEN year(reading_date) = 2022 THEN kwh ELSE 0 END) AS t
  FROM d WHERE year(reading_date) IN (2021, 2022) GROUP BY house_id, q
),
r AS (SELECT house_id FROM q GROUP BY house_id HAVING count_if(t > b) >= 3)
SELECT h.house_id, h.city FROM houses h JOIN r ON r.house_id = h.house_id
"""

CITIES_FEW_DECREASES_SQL = f"""
WITH d AS ({_DAILY_SQL}),
y AS (SELECT house_id, year(reading_date) AS y, sum(kwh) AS s FROM d GROUP BY house_id, y),
fell AS (SELECT DISTINCT a.house_id FROM y a JOIN y b ON b.house_id = a.house_id AND b.y = a.y - 1
         WHERE a.s < b.s),
c AS (SELECT h.city, count(f.house_id) AS n FROM houses h LEFT JOIN fell f ON f.house_id = h.house_id
      GROUP BY h.city)
SELECT city FROM c WHERE n <= 2
"""

HOUSE_POWER_COMPARE_YEARS_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT house_id,
       CAST(sum(CASE WHEN year(reading_date) = 2021 THEN kwh ELSE 0 END) AS DOUBLE) AS base_kwh,
       CAST(sum(CASE WHEN year(reading_date) = 2022 THEN kwh ELSE 0 END) AS DOUBLE) AS target_kwh
FROM d GROUP BY house_id
"""

HOUSE_POWER_YEARLY_CHANGE_SQL = f"""
WITH d AS ({_DAILY_SQL}),
y AS (SELECT house_id, CAST(year(reading_date) AS INTEGER) AS year, sum(kwh) AS s FROM d GROUP BY 1, 2)
SELECT a.house_id, a.year, CAST(a.s AS DOUBLE) AS kwh, CAST(a.s - b.s AS DOUBLE) AS change
FROM y a JOIN y b ON b.house_id = a.house_id AND b.year = a.year - 1
"""

HOUSE_MONTHLY_STATS_SQL = """
WITH d AS (SELECT DISTINCT house_id, reading_date, kwh FROM house_power WHERE kwh IS NOT NULL)
SELECT house_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh, avg(kwh) AS avg_kwh
FROM d GROUP BY 1, 2
"""

HOUSE_POWER_GAPS_SQL = """
WITH d AS (SELECT DISTINCT house_id, reading_date FROM house_power)
SELECT house_id, min(reading_date) AS first_day, max(reading_date) AS last_day,
       CAST(date_diff('day', min(reading_date), max(reading_date)) + 1 - count(*) AS BIGINT) AS missing_days
FROM d GROUP BY house_id
"""
