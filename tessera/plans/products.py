"""Product and daily-unit queries.

``products``: (product_id, name, category). ``units``: (product_id, sale_date,
units); rows equal in (product_id, sale_date) are copies of one day's sale and
count once, and a null ``units`` counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import band_counts, compare_periods, first_copy
from tessera.operators.filters import in_years
from tessera.operators.joins import left_anti_rows
from tessera.operators.ranking import top_per_group, top_with_ties
from tessera.operators.windows import period_change
from tessera.plans._output import emit_lines
from tessera.sources.tables import load

DAY_KEY = ["product_id", "sale_date"]


def daily_units(units: DataFrame, years: list[int] | None = None) -> DataFrame:
    """One row per product and day, restricted to ``years`` before the shuffle."""
    rows = units if years is None else units.where(in_years("sale_date", years))
    return first_copy(rows, DAY_KEY).select(
        "product_id", "sale_date", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def yearly_units(units: DataFrame) -> DataFrame:
    """Units per (product_id, year) over the years in which the product has rows."""
    return (
        daily_units(units)
        .groupBy("product_id", F.year("sale_date").alias("year"))
        .agg(F.sum("units").alias("units"))
    )


def largest_categories(products: DataFrame) -> DataFrame:
    """All categories tied for the most products (null category ignored)."""
    counts = products.where(F.col("category").isNotNull()).groupBy("category").count()
    return top_with_ties(counts, "count").select("category")


def products_sales_decreased(units: DataFrame, base: int = 2019, target: int = 2021) -> DataFrame:
    """Products with strictly fewer units in ``target`` than in ``base``; a missing year is 0."""
    daily = daily_units(units, [base, target])
    sums = compare_periods(daily, ["product_id"], F.year("sale_date"), base, target, F.col("units"))
    return sums.where(F.col("target") < F.col("base")).select("product_id")


def best_sellers_per_year(units: DataFrame) -> DataFrame:
    """Per year, every product whose yearly units equal that year's largest."""
    return top_per_group(yearly_units(units), ["year"], "units").select("year", "product_id")


def products_unsold_in_year(products: DataFrame, units: DataFrame, year: int = 2021) -> DataFrame:
    """Listed products whose units over ``year`` total 0 (no, zero or only null units)."""
    sold = (
        daily_units(units, [year])
        .groupBy("product_id")
        .agg(F.sum("units").alias("total"))
        .where(F.col("total") != 0)
    )
    return products.join(sold, "product_id", "left_anti").select("product_id", "category")


def product_yearly_change(units: DataFrame) -> DataFrame:
    """Yearly units and the change from the immediately preceding year."""
    return period_change(yearly_units(units), ["product_id"], "year", "units").select(
        "product_id", "year", "units", "change"
    )


def category_units_bands(
    products: DataFrame, units: DataFrame, low_below: int = 1000, high_above: int = 10000
) -> DataFrame:
    """Per category, products with lifetime units below, between and above the bounds."""
    totals = daily_units(units).groupBy("product_id").agg(F.sum("units").alias("total"))
    listed = products.where(F.col("category").isNotNull()).select("product_id", "category")
    joined = listed.join(totals, "product_id", "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0))
    )
    return band_counts(
        joined,
        ["category"],
        [
            ("n_low", F.col("total") < low_below),
            ("n_mid", (F.col("total") >= low_below) & (F.col("total") <= high_above)),
            ("n_high", F.col("total") > high_above),
        ],
    )


def unlisted_product_days(products: DataFrame, units: DataFrame) -> DataFrame:
    """Days with sales records per product id that the product list lacks.

    Shows which ids the list should gain, or which records carry a wrong id.
    Records without a product id are left out.
    """
    days = daily_units(units.where(F.col("product_id").isNotNull())).select("product_id")
    unlisted = left_anti_rows(days, products.select("product_id"))
    return unlisted.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_days"))


def run_largest_categories(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_lines(largest_categories(load(spark, data_dir, "products")), out)


def run_products_sales_decreased(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(products_sales_decreased(load(spark, data_dir, "product_units")), out)


def run_best_sellers_per_year(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(best_sellers_per_year(load(spark, data_dir, "product_units")), out)


def run_products_unsold_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_unsold_in_year(
        load(spark, data_dir, "products"), load(spark, data_dir, "product_units")
    )


def run_product_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_yearly_change(load(spark, data_dir, "product_units"))


def run_category_units_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_units_bands(
        load(spark, data_dir, "products"), load(spark, data_dir, "product_units")
    )


def run_unlisted_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_product_days(
        load(spark, data_dir, "products"), load(spark, data_dir, "product_units")
    )


_DAILY_SQL = "SELECT DISTINCT product_id, sale_date, coalesce(units, 0) AS units FROM product_units"

LARGEST_CATEGORIES_SQL = """
WITH c AS (SELECT category, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY category)
SELECT category FROM c WHERE n = (SELECT max(n) FROM c)
"""

PRODUCTS_SALES_DECREASED_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (
  SELECT product_id,
         sum(CASE WHEN year(sale_date) = 2019 THEN units ELSE 0 END) AS b,
         sum(CASE WHEN year(sale_date) = 2021 THEN units ELSE 0 END) AS t
  FROM d GROUP BY product_id
)
SELECT product_id FROM s WHERE t < b
"""

BEST_SELLERS_PER_YEAR_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, product_id, sum(units) AS total
      FROM d GROUP BY 1, 2)
SELECT year, product_id FROM s
WHERE (year, total) IN (SELECT (year, max(total)) FROM s GROUP BY year)
"""

PRODUCTS_UNSOLD_IN_YEAR_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT product_id, sum(units) AS total FROM d WHERE year(sale_date) = 2021 GROUP BY 1)
SELECT p.product_id, p.category FROM products p
LEFT JOIN s ON s.product_id = p.product_id
WHERE coalesce(s.total, 0) = 0
"""

PRODUCT_YEARLY_CHANGE_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT product_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(units) AS BIGINT) AS units
      FROM d GROUP BY 1, 2)
SELECT a.product_id, a.year, a.units, a.units - b.units AS change
FROM s a JOIN s b ON b.product_id = a.product_id AND b.year = a.year - 1
"""

CATEGORY_UNITS_BANDS_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT product_id, sum(units) AS total FROM d GROUP BY 1),
p AS (SELECT p.category, coalesce(s.total, 0) AS total FROM products p
      LEFT JOIN s ON s.product_id = p.product_id WHERE p.category IS NOT NULL)
SELECT category,
       CAST(count_if(total < 1000) AS BIGINT) AS n_low,
       CAST(count_if(total >= 1000 AND total <= 10000) AS BIGINT) AS n_mid,
       CAST(count_if(total > 10000) AS BIGINT) AS n_high
FROM p GROUP BY category
"""

UNLISTED_PRODUCT_DAYS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS n_days
FROM (SELECT DISTINCT product_id, sale_date FROM product_units WHERE product_id IS NOT NULL) d
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
GROUP BY product_id
"""
