"""Whole batch jobs: read inputs, run one or two queries, write each result as text.

Each job takes its input paths and an output folder per result. The folders
are checked before anything runs, and the job fails without writing if one
already exists. Jobs with two results return the written lines read back,
tagged with the folder they went to (``output`` 1 or 2).

Run from the command line as::

    python -m tessera.plans.reports sales PRODUCTS UNITS OUT1 OUT2
    python -m tessera.plans.reports datacenters POWER CENTERS OUT1 OUT2 --year 2022
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import energy, products, purchases, recruitment, revenue, text_reports
from tessera.plans._output import write_one, write_two
from tessera.sources.tables import check_parquet_schema, read_table
from tessera.sources.text import read_text_table


def read_input(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` at ``path`` by its fixed schema, from Parquet or comma-separated text.

    Parquet inputs are checked against the fixed schema first.
    """
    if fmt == "parquet":
        check_parquet_schema(spark, path, name)
        return read_table(spark, path, name)
    if fmt == "text":
        return read_text_table(spark, path, name)
    raise ValueError(f"unknown input format {fmt!r}")


def sales_report_job(
    spark: SparkSession,
    products_path: str,
    units_path: str,
    out1: str,
    out2: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Products with decreased sales (2019 to 2021) into ``out1``; yearly best sellers into ``out2``.

    Both results come from the daily units alone; the products input is
    checked like the others (it must exist and, as Parquet, match its schema)
    but none of its rows is needed.
    """
    read_input(spark, products_path, "products", fmt)
    units = read_input(spark, units_path, "product_units", fmt)
    return write_two(
        spark,
        products.products_sales_decreased(units),
        products.best_sellers_per_year(units),
        out1,
        out2,
    )


def recruitment_report_job(
    spark: SparkSession,
    postings_path: str,
    offers_path: str,
    contracts_path: str,
    out1: str,
    out2: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Top salary countries into ``out1``; top titles per country into ``out2``."""
    postings = read_input(spark, postings_path, "job_postings", fmt)
    offers = read_input(spark, offers_path, "job_offers", fmt)
    contracts = read_input(spark, contracts_path, "job_contracts", fmt)
    return write_two(
        spark,
        recruitment.top_salary_countries(postings, offers),
        recruitment.country_top_titles(postings, offers, contracts),
        out1,
        out2,
    )


def purchases_report_job(
    spark: SparkSession,
    purchases_path: str,
    catalogue_path: str,
    out1: str,
    out2: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Top buyers of 2022 or 2023 into ``out1``; top items per category into ``out2``."""
    bought = read_input(spark, purchases_path, "purchases", fmt)
    catalogue = read_input(spark, catalogue_path, "catalogue", fmt)
    return write_two(
        spark,
        purchases.top_buyers_any_year(bought),
        purchases.category_top_items(bought, catalogue),
        out1,
        out2,
    )


def energy_report_job(
    spark: SparkSession,
    houses_path: str,
    power_path: str,
    out1: str,
    out2: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Countries without heavy users (2022) into ``out1``; heavy cities per country (2021) into ``out2``."""
    houses = read_input(spark, houses_path, "houses", fmt)
    power = read_input(spark, power_path, "house_power", fmt)
    return write_two(
        spark,
        energy.countries_without_heavy_users(houses, power),
        energy.heavy_cities_per_country(houses, power),
        out1,
        out2,
    )


def sales_revenue_job(
    spark: SparkSession,
    products_path: str,
    prices_path: str,
    units_path: str,
    out: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Revenue per category and year, at the prices valid on each day, as text lines into ``out``."""
    rows = revenue.sales_revenue(
        read_input(spark, products_path, "products", fmt),
        read_input(spark, prices_path, "prices", fmt),
        read_input(spark, units_path, "product_units", fmt),
    )
    return write_one(spark, rows, out)


JOBS = {
    "sales": sales_report_job,
    "revenue": sales_revenue_job,
    "recruitment": recruitment_report_job,
    "purchases": purchases_report_job,
    "energy": energy_report_job,
    "datacenters": text_reports.datacenter_report_job,
    "astronomy": text_reports.astronomy_report_job,
    "meetings": text_reports.meetings_report_job,
    "series": text_reports.series_report_job,
    "films": text_reports.films_report_job,
    "forum": text_reports.forum_report_job,
    "temperatures": text_reports.temperature_report_job,
}


def parser() -> argparse.ArgumentParser:
    """One subcommand per job: its paths in order, and an option for each parameter with a default."""
    top = argparse.ArgumentParser(prog="python -m tessera.plans.reports")
    commands = top.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=(job.__doc__ or "").partition("\n")[0].replace("`", ""))
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is inspect.Parameter.empty:
                command.add_argument(parameter.name)
            else:
                command.add_argument(f"--{parameter.name}", type=type(parameter.default), default=parameter.default)
    return top


def main(argv: Sequence[str]) -> int:
    given = vars(parser().parse_args(argv))
    job = JOBS[given.pop("job")]
    job(SparkSession.builder.getOrCreate(), **given)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
