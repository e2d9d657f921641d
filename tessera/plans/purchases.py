"""Purchase queries over timestamped sales and the item catalogue.

``purchases``: (sold_at timestamp without zone, user_id, item_id, price).
One reseller account holds a large share of all rows and a few items are
bought by almost everyone, so every per-user or per-item count is computed
with a partial aggregation before its shuffle, and distinct counts go
through Spark's expansion on (key, value) pairs, which spreads a hot key over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.filters import date_between, in_years
from tessera.operators.ranking import top_on_metrics, top_per_group
from tessera.plans._output import emit_lines
from tessera.sources.tables import load


def users_many_distinct_items(
    purchases: DataFrame,
    start: str = "2020-01-01",
    end: str = "2023-12-21",
    min_items: int = 50,
) -> DataFrame:
    """Users with at least ``min_items`` distinct items bought in [start, end] (whole days).

    The default window ends on 21 December 2023, the cut-off this report has
    always used, not on the last day of the year.
    """
    in_range = purchases.where(date_between("sold_at", start, end, timestamp=True))
    return (
        in_range.select("user_id", "item_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_items"))
        .where(F.col("_items") >= min_items)
        .select("user_id")
    )


def top_buyers_any_year(purchases: DataFrame, years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Users whose purchase count equals the largest count of either year; ties kept."""
    first, second = years
    year = F.year("sold_at")
    counts = (
        purchases.where(in_years("sold_at", years, timestamp=True))
        .groupBy("user_id")
        .agg(F.count_if(year == first).alias("_c1"), F.count_if(year == second).alias("_c2"))
    )
    return top_on_metrics(counts, ["_c1", "_c2"], mode="any").select("user_id")


def category_top_items(
    purchases: DataFrame, catalogue: DataFrame, years: tuple[int, ...] = (2022, 2023)
) -> DataFrame:
    """Per category, the items with the most distinct buyers; unsold categories get ``NoPurchases``."""
    buyers = (
        purchases.where(in_years("sold_at", years, timestamp=True))
        .select("item_id", "user_id")
        .distinct()
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    rated = buyers.join(catalogue.select("item_id", "category"), "item_id")
    winners = top_per_group(rated, ["category"], "buyers").select(
        "category", F.col("item_id").cast("string").alias("item_id")
    )
    # Every category joins its winners; one without any gets a single flagged
    # row. Purchases are aggregated once, feeding both kinds of row.
    categories = catalogue.select("category").distinct()
    return categories.join(winners, "category", "left").select(
        "category", F.coalesce(F.col("item_id"), F.lit("NoPurchases")).alias("item_id")
    )


def _with_category(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Purchases of catalogued items with their category.

    The catalogue side is broadcast when it is small enough, which makes the
    join a map-side lookup; otherwise both sides are shuffled on item_id and
    adaptive execution splits the partitions of items bought everywhere.
    Reducing purchases per (user, item) first would add a full shuffle without
    removing the one the join needs.
    """
    return purchases.select("user_id", "item_id").join(
        catalogue.select("item_id", "category"), "item_id"
    )


def users_buying_every_category(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Users who bought in every category that has at least one purchase."""
    pairs = _with_category(purchases, catalogue).select("user_id", "category").distinct()
    n_categories = pairs.agg(F.count_distinct("category")).scalar()
    return (
        pairs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == n_categories)
        .select("user_id")
    )


def category_distinct_buyers_approx(
    purchases: DataFrame, catalogue: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct buyers per category (HyperLogLog++, relative std. deviation ``rsd``).

    Unlike an exact distinct count, the sketch needs no shuffle of (category,
    user) pairs: each task merges fixed-size registers per category.
    """
    return (
        _with_category(purchases, catalogue)
        .groupBy("category")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"))
    )


def user_category_frequencies(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per user, a map from category to the user's number of purchases in it."""
    per_pair = (
        _with_category(purchases, catalogue)
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_pair.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("counts")
    )


def item_top_buyer_share(purchases: DataFrame) -> DataFrame:
    """Per item, its purchases, its largest buyer and that buyer's share of them.

    Flags items whose sales hinge on one account. Ties between buyers go to
    the smallest user id. Both steps are partial aggregations: per (item,
    user) and then per item, so an item bought everywhere or a reseller
    buying everything never lands whole in one task.
    """
    per_buyer = purchases.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(F.col("_n"), (-F.col("user_id")).alias("_neg_user")))
    per_item = per_buyer.groupBy("item_id").agg(F.sum("_n").alias("n"), best.alias("_best"))
    return per_item.select(
        "item_id",
        "n",
        (-F.col("_best._neg_user")).alias("top_user_id"),
        F.col("_best._n").alias("top_n"),
        (F.col("_best._n") / F.col("n")).alias("share"),
    )


def purchases_distinct_rows(purchases: DataFrame) -> DataFrame:
    """Each distinct purchase row once; nulls compare equal."""
    return purchases.select("sold_at", "user_id", "item_id", "price").distinct()


def category_monthly_revenue_change(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Revenue per category and month against the same month a year earlier, to see seasonal change.

    A null price counts as 0 and purchases of unknown items drop out. The
    year-earlier revenue is null without a purchase in that month; the ratio
    is null without it or if it is 0.
    """
    month = F.trunc(F.col("sold_at").cast("date"), "month").alias("month")
    per_item = purchases.groupBy("item_id", month).agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    now = (
        per_item.join(catalogue.select("item_id", "category"), "item_id")
        .groupBy("category", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    before = now.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("revenue_year_before"))
    ratio = F.try_divide("revenue", "revenue_year_before").alias("ratio")
    return now.join(before, ["category", "month"], "left").select("category", "month", "revenue", "revenue_year_before", ratio)


def buyer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its buyers buy again in each later month.

    ``share`` is their part of all buyers of that first month.
    """
    month = F.trunc(F.col("sold_at").cast("date"), "month").alias("month")
    active = purchases.select("user_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort")
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = active.select("month", cohort).groupBy("cohort", later).agg(F.count(F.lit(1)).alias("buyers"))
    # The largest count of a cohort is that of its first month, when all of it bought.
    everyone = F.max("buyers").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("buyers") / everyone)


def run_users_many_distinct_items(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    return emit_lines(users_many_distinct_items(load(spark, data_dir, "purchases")), out)


def run_top_buyers_any_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_lines(top_buyers_any_year(load(spark, data_dir, "purchases")), out)


def run_category_top_items(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = category_top_items(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "catalogue")
    )
    return emit_lines(result, out)


def run_users_buying_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_buying_every_category(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "catalogue")
    )


def run_category_distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_distinct_buyers_approx(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "catalogue")
    )


def run_user_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_category_frequencies(
        load(spark, data_dir, "purchases"), load(spark, data_dir, "catalogue")
    )


def run_category_monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_monthly_revenue_change(load(spark, data_dir, "purchases"), load(spark, data_dir, "catalogue"))


def run_buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_cohort_retention(load(spark, data_dir, "purchases"))


def run_item_top_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_top_buyer_share(load(spark, data_dir, "purchases"))


def run_purchases_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_distinct_rows(load(spark, data_dir, "purchases"))


USERS_MANY_DISTINCT_ITEMS_SQL = """
SELECT user_id FROM purchases
WHERE sold_at >= TIMESTAMP '2020-01-01 00:00:00' AND sold_at < TIMESTAMP '2023-12-22 00:00:00'
GROUP BY user_id HAVING count(DISTINCT item_id) >= 50
"""

TOP_BUYERS_ANY_YEAR_SQL = """
WITH c AS (
  SELECT user_id, count_if(year(sold_at) = 2022) AS c1, count_if(year(sold_at) = 2023) AS c2
  FROM purchases WHERE year(sold_at) IN (2022, 2023) GROUP BY user_id
)
SELECT user_id FROM c
WHERE c1 = coalesce((SELECT max(c1) FROM c), 0) OR c2 = coalesce((SELECT max(c2) FROM c), 0)
"""

CATEGORY_TOP_ITEMS_SQL = """
WITH b AS (
  SELECT item_id, count(DISTINCT user_id) AS buyers FROM purchases
  WHERE year(sold_at) IN (2022, 2023) GROUP BY item_id
),
j AS (SELECT c.category, b.item_id, b.buyers FROM b JOIN catalogue c ON c.item_id = b.item_id)
SELECT category, CAST(item_id AS VARCHAR) AS item_id FROM j
WHERE (category, buyers) IN (SELECT (category, max(buyers)) FROM j GROUP BY category)
UNION ALL
SELECT DISTINCT category, 'NoPurchases' AS item_id FROM catalogue
WHERE category NOT IN (SELECT category FROM j)
"""

USERS_BUYING_EVERY_CATEGORY_SQL = """
WITH j AS (
  SELECT DISTINCT p.user_id, c.category FROM purchases p JOIN catalogue c ON c.item_id = p.item_id
)
SELECT user_id FROM j GROUP BY user_id
HAVING count(*) = (SELECT count(DISTINCT category) FROM j)
"""

PURCHASES_DISTINCT_ROWS_SQL = "SELECT DISTINCT sold_at, user_id, item_id, price FROM purchases"

ITEM_TOP_BUYER_SHARE_SQL = """
WITH c AS (SELECT item_id, user_id, count(*) AS n FROM purchases GROUP BY 1, 2),
t AS (SELECT item_id, sum(n) AS total, max(n) AS top_n FROM c GROUP BY 1)
SELECT t.item_id, CAST(t.total AS BIGINT) AS n,
       (SELECT min(c.user_id) FROM c WHERE c.item_id = t.item_id AND c.n = t.top_n) AS top_user_id,
       CAST(t.top_n AS BIGINT) AS top_n, t.top_n / t.total AS share
FROM t
"""

CATEGORY_MONTHLY_REVENUE_CHANGE_SQL = """
WITH r AS (
  SELECT c.category, CAST(date_trunc('month', p.sold_at) AS DATE) AS month, sum(coalesce(p.price, 0)) AS revenue
  FROM purchases p JOIN catalogue c ON c.item_id = p.item_id GROUP BY 1, 2
)
SELECT a.category, a.month, a.revenue, b.revenue AS revenue_year_before,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue END AS ratio
FROM r a LEFT JOIN r b ON b.category = a.category AND b.month = CAST(a.month - INTERVAL 1 YEAR AS DATE)
"""

BUYER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM purchases),
f AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS users FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_later,
       count(*) AS buyers, count(*) / any_value(s.users) AS share
FROM a JOIN f ON f.user_id = a.user_id JOIN s ON s.cohort = f.cohort GROUP BY 1, 2
"""
