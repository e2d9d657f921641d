"""Checking references between tables before they are joined.

Run from the command line as::

    python -m tessera.plans.references TABLES OUT
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.session import path_exists
from tessera.sources.tables import load

# The referring column, and the table whose first column has the ids.
REFERENCES = (
    ("product_units", "product_id", "products"),
    ("job_offers", "job_id", "job_postings"),
    ("job_contracts", "offer_id", "job_offers"),
    ("purchases", "item_id", "catalogue"),
    ("house_power", "house_id", "houses"),
    ("station_readings", "station_id", "station_neighbors"),
    ("station_neighbors", "neighbors", "station_neighbors"),
)


class Dangling(NamedTuple):
    """Rows that refer to another table, and those whose partner is missing."""

    n_rows: int
    n_missing: int
    n_missing_ids: int


def set_aside_dangling(rows: DataFrame, column: str, ids: DataFrame, out: str) -> Dangling:
    """Write the rows whose ``column`` is not among ``ids`` (one column) to the new folder ``out``.

    The rows are read once: the job that writes those without a partner also
    counts all of them. Repeated rows stay repeated, and each element of a list
    column is a row of its own. A null names no partner, so its row is missing
    one, but it is no id.
    """
    if isinstance(rows.schema[column].dataType, ArrayType):
        rows = rows.withColumn(column, F.explode(column)).where(F.col(column).isNotNull())
    partners = ids.toDF("_id").distinct().withColumn("_found", F.lit(True))
    missing = F.col("_found").isNull()
    # Counted after the join, in the tasks that write: a repeated task isn't counted twice.
    counts = Observation()
    checked = rows.join(partners, F.col(column) == F.col("_id"), "left").observe(
        counts, F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).alias("n_missing")
    )
    checked.where(missing).select(*rows.columns).write.parquet(out)
    lost_ids = rows.sparkSession.read.schema(rows.schema).parquet(out).select(column).where(F.col(column).isNotNull()).distinct()
    return Dangling(counts.get["n_rows"], counts.get["n_missing"], lost_ids.count())


def dangling_references_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Check every reference between the tables in ``data_dir``; one row per reference.

    The rows without a partner go to a folder per reference under ``out``,
    named like ``purchases.item_id``. The job fails before it writes anything
    if one of these folders exists.
    """
    folders = {(table, column): f"{out.rstrip('/')}/{table}.{column}" for table, column, _ in REFERENCES}
    taken = [path for path in folders.values() if path_exists(spark, path)]
    if taken:
        raise FileExistsError(f"output folder already exists: {', '.join(taken)}")
    report = []
    for table, column, other in REFERENCES:
        partner = load(spark, data_dir, other)
        found = set_aside_dangling(load(spark, data_dir, table), column, partner.select(partner.columns[0]), folders[table, column])
        report.append((f"{table}.{column}", *found))
    return spark.createDataFrame(report, "reference string, n_rows long, n_missing long, n_missing_ids long")


def _reference_sql(table: str, column: str, other: str, key: str) -> str:
    values = f"SELECT unnest({column}) AS v FROM {table}" if column == "neighbors" else f"SELECT {column} AS v FROM {table}"
    missing = f"v NOT IN (SELECT {key} FROM {other})"
    return (
        f"SELECT '{table}.{column}' AS reference, count(*) AS n_rows, count(*) FILTER ({missing}) AS n_missing, "
        f"count(DISTINCT v) FILTER ({missing}) AS n_missing_ids FROM ({values}) WHERE v IS NOT NULL"
    )


DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    (
        _reference_sql("product_units", "product_id", "products", "product_id"),
        _reference_sql("job_offers", "job_id", "job_postings", "job_id"),
        _reference_sql("job_contracts", "offer_id", "job_offers", "offer_id"),
        _reference_sql("purchases", "item_id", "catalogue", "item_id"),
        _reference_sql("house_power", "house_id", "houses", "house_id"),
        _reference_sql("station_readings", "station_id", "station_neighbors", "station_id"),
        _reference_sql("station_neighbors", "neighbors", "station_neighbors", "station_id"),
    )
)


def main(argv: Sequence[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m tessera.plans.references TABLES OUT")
        return 2
    dangling_references_job(SparkSession.builder.getOrCreate(), *argv).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
