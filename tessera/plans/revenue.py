"""Revenue of daily sales at prices that change over time.

``prices``: (product_id, start_date, end_date, price), each price valid from
its first to its last day. ``products`` and ``units`` are those of
``tessera.plans.products``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.periods import value_on_day
from tessera.plans.products import daily_units


def sales_revenue(products: DataFrame, prices: DataFrame, units: DataFrame) -> DataFrame:
    """Per category and year: units sold, their revenue, and the units of days without a valid price.

    Products that lack a category, or are missing from the list, share one
    group with a null category. Sales are added up per product and year before
    they meet the product list.
    """
    priced = value_on_day(daily_units(units), prices, ["product_id"], "sale_date", "price")
    yearly = priced.groupBy("product_id", F.year("sale_date").alias("year")).agg(
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
        F.sum(F.when(F.col("price").isNull(), F.col("units"))).alias("unpriced_units"),
    )
    return (
        yearly.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "year")
        .agg(
            F.sum("units").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("unpriced_units"), F.lit(0)).alias("unpriced_units"),
        )
    )


SALES_REVENUE_SQL = """
WITH daily AS (
  SELECT product_id, sale_date, coalesce(any_value(units), 0) AS units FROM product_units GROUP BY 1, 2
),
priced AS (
  SELECT d.product_id, d.sale_date, d.units, arg_max(p.price, (p.start_date, p.price)) AS price
  FROM daily d LEFT JOIN prices p ON p.product_id = d.product_id AND d.sale_date BETWEEN p.start_date AND p.end_date
  GROUP BY ALL
)
SELECT category, CAST(year(sale_date) AS INTEGER) AS year, sum(units) AS units,
       coalesce(sum(units * price), 0) AS revenue,
       coalesce(sum(units) FILTER (price IS NULL), 0) AS unpriced_units
FROM priced LEFT JOIN products USING (product_id)
GROUP BY 1, 2
"""
