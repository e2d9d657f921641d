"""Recruitment queries over job postings, offers and contracts.

Status text compares as stored: only ``'Accepted'`` is accepted and only
``'Rejected'`` is rejected; other spellings, trailing spaces and null are
neither. Offers are reduced to one row per job before they meet the postings,
so a posting with very many offers costs one row in the join, not thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k, top_per_group
from tessera.plans._output import emit_key_value, emit_lines
from tessera.sources.tables import load
from tessera.sources.text import read_text_table

ACCEPTED = "Accepted"
REJECTED = "Rejected"


def jobs_only_rejected(
    offers: DataFrame, salary_over: float = 100000, min_rejected: int = 10
) -> DataFrame:
    """Jobs with no accepted offer and at least ``min_rejected`` rejected offers above the salary."""
    per_job = offers.groupBy("job_id").agg(
        F.count_if(F.col("status") == ACCEPTED).alias("_accepted"),
        F.count_if((F.col("status") == REJECTED) & (F.col("salary") > salary_over)).alias(
            "n_rejected"
        ),
    )
    return per_job.where(
        (F.col("_accepted") == 0) & (F.col("n_rejected") >= min_rejected)
    ).select("job_id", "n_rejected")


def top_salary_countries(postings: DataFrame, offers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the highest mean salary of accepted offers (ties by country)."""
    per_job = (
        offers.where((F.col("status") == ACCEPTED) & F.col("salary").isNotNull())
        .groupBy("job_id")
        .agg(F.sum("salary").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    per_country = (
        per_job.join(postings.select("job_id", "country"), "job_id")
        .groupBy("country")
        .agg((F.sum("_sum") / F.sum("_n")).alias("avg_salary"))
    )
    return top_k(per_country, [F.desc("avg_salary"), F.asc("country")], k)


def country_top_titles(
    postings: DataFrame, offers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Per country, the titles with the most contracts signed through accepted offers."""
    accepted = offers.where(F.col("status") == ACCEPTED).select("offer_id", "job_id")
    per_job = (
        contracts.select("offer_id")
        .join(accepted, "offer_id")
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_title = (
        per_job.join(postings.select("job_id", "country", "title"), "job_id")
        .groupBy("country", "title")
        .agg(F.sum("_n").alias("n_contracts"))
    )
    return top_per_group(per_title, ["country"], "n_contracts").select(
        "country", "title", "n_contracts"
    )


def job_offer_status_counts(postings: DataFrame, offers: DataFrame) -> DataFrame:
    """Per posting, numbers of accepted, rejected and other offers; postings without offers get 0."""
    status = F.col("status")
    per_job = offers.groupBy("job_id").agg(
        F.count_if(status == ACCEPTED).alias("n_accepted"),
        F.count_if(status == REJECTED).alias("n_rejected"),
        F.count_if(status.isNull() | ~status.isin(ACCEPTED, REJECTED)).alias("n_other"),
    )
    zero = F.lit(0).cast("bigint")
    return postings.select("job_id").join(per_job, "job_id", "left").select(
        "job_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_accepted", "n_rejected", "n_other")],
    )


def offer_acceptance_by_country(postings: DataFrame, offers: DataFrame) -> DataFrame:
    """Per country, accepted offers over decided (accepted or rejected) offers.

    Offers are counted per job first, so a posting with very many offers
    joins the postings as one row. Offers of unknown jobs and countries
    without a decided offer are left out.
    """
    status = F.col("status")
    per_job = offers.groupBy("job_id").agg(
        F.count_if(status == ACCEPTED).alias("_accepted"),
        F.count_if(status == REJECTED).alias("_rejected"),
    )
    per_country = (
        per_job.join(postings.select("job_id", "country"), "job_id")
        .groupBy("country")
        .agg(F.sum("_accepted").alias("n_accepted"), F.sum("_rejected").alias("n_rejected"))
        .where((F.col("n_accepted") + F.col("n_rejected")) > 0)
    )
    return per_country.withColumn(
        "acceptance", F.col("n_accepted") / (F.col("n_accepted") + F.col("n_rejected"))
    )


def contracts_without_accepted_offer(offers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts whose offer is missing (``missing_offer``) or not accepted (``not_accepted``)."""
    known = offers.select("offer_id", "status", F.lit(True).alias("_known"))
    joined = contracts.select("contract_id", "offer_id").join(known, "offer_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("missing_offer")).otherwise(F.lit("not_accepted"))
    return joined.where(
        F.col("_known").isNull() | ~F.col("status").eqNullSafe(F.lit(ACCEPTED))
    ).select("contract_id", "offer_id", "status", reason.alias("reason"))


def run_jobs_only_rejected(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = jobs_only_rejected(load(spark, data_dir, "job_offers"))
    return emit_key_value(result, out, "job_id", ["n_rejected"])


def run_jobs_only_rejected_from_text(
    spark: SparkSession, offers_path: str, out: str | None = None
) -> DataFrame:
    """As ``run_jobs_only_rejected`` over offers stored as comma-separated text.

    Header lines (first field ``OfferID``) are dropped wherever they occur and
    a malformed line fails the job.
    """
    result = jobs_only_rejected(read_text_table(spark, offers_path, "job_offers"))
    return emit_key_value(result, out, "job_id", ["n_rejected"])


def run_top_salary_countries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = top_salary_countries(
        load(spark, data_dir, "job_postings"), load(spark, data_dir, "job_offers")
    )
    return emit_lines(result, out)


def run_country_top_titles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    result = country_top_titles(
        load(spark, data_dir, "job_postings"),
        load(spark, data_dir, "job_offers"),
        load(spark, data_dir, "job_contracts"),
    )
    return emit_lines(result, out)


def run_job_offer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_offer_status_counts(
        load(spark, data_dir, "job_postings"), load(spark, data_dir, "job_offers")
    )


def run_offer_acceptance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_acceptance_by_country(
        load(spark, data_dir, "job_postings"), load(spark, data_dir, "job_offers")
    )


def run_contracts_without_accepted_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts_without_accepted_offer(
        load(spark, data_dir, "job_offers"), load(spark, data_dir, "job_contracts")
    )


JOBS_ONLY_REJECTED_SQL = """
SELECT job_id, CAST(count_if(status = 'Rejected' AND salary > 100000) AS BIGINT) AS n_rejected
FROM job_offers GROUP BY job_id
HAVING count_if(status = 'Accepted') = 0 AND count_if(status = 'Rejected' AND salary > 100000) >= 10
"""

TOP_SALARY_COUNTRIES_SQL = """
SELECT p.country, avg(o.salary) AS avg_salary
FROM job_offers o JOIN job_postings p ON p.job_id = o.job_id
WHERE o.status = 'Accepted' AND o.salary IS NOT NULL
GROUP BY p.country ORDER BY avg_salary DESC, p.country LIMIT 3
"""

COUNTRY_TOP_TITLES_SQL = """
WITH c AS (
  SELECT p.country, p.title, count(*) AS n
  FROM job_contracts k
  JOIN job_offers o ON o.offer_id = k.offer_id AND o.status = 'Accepted'
  JOIN job_postings p ON p.job_id = o.job_id
  GROUP BY p.country, p.title
)
SELECT country, title, CAST(n AS BIGINT) AS n_contracts FROM c
WHERE (country, n) IN (SELECT (country, max(n)) FROM c GROUP BY country)
"""

JOB_OFFER_STATUS_COUNTS_SQL = """
SELECT p.job_id,
       CAST(count_if(coalesce(o.status = 'Accepted', false)) AS BIGINT) AS n_accepted,
       CAST(count_if(coalesce(o.status = 'Rejected', false)) AS BIGINT) AS n_rejected,
       CAST(count_if(o.offer_id IS NOT NULL AND (o.status IS NULL OR o.status NOT IN ('Accepted', 'Rejected'))) AS BIGINT) AS n_other
FROM job_postings p LEFT JOIN job_offers o ON o.job_id = p.job_id
GROUP BY p.job_id
"""

CONTRACTS_WITHOUT_ACCEPTED_OFFER_SQL = """
SELECT k.contract_id, k.offer_id, o.status,
       CASE WHEN o.offer_id IS NULL THEN 'missing_offer' ELSE 'not_accepted' END AS reason
FROM job_contracts k LEFT JOIN job_offers o ON o.offer_id = k.offer_id
WHERE o.offer_id IS NULL OR o.status IS DISTINCT FROM 'Accepted'
"""

OFFER_ACCEPTANCE_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT p.country,
         CAST(count_if(coalesce(o.status = 'Accepted', false)) AS BIGINT) AS n_accepted,
         CAST(count_if(coalesce(o.status = 'Rejected', false)) AS BIGINT) AS n_rejected
  FROM job_offers o JOIN job_postings p ON p.job_id = o.job_id
  GROUP BY p.country
)
SELECT country, n_accepted, n_rejected, n_accepted / (n_accepted + n_rejected) AS acceptance
FROM c WHERE n_accepted + n_rejected > 0
"""
