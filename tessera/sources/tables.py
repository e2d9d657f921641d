"""Parquet tables read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import path_exists
from tessera.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_parquet_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the Parquet files at ``path`` hold every column of table ``name`` with its type.

    Only file footers are read, on the driver, so a wrong or retyped input
    stops the job before any task runs.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [
        f"{f.name} ({stored.get(f.name)} instead of {f.dataType})"
        for f in TABLES[name].fields
        if stored.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"{path} does not match the {name} schema: {', '.join(wrong)}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of part files) by its fixed schema.

    Giving the schema up front skips footer-based inference on the driver and
    lets the scan prune columns and push filters down before any data moves.
    """
    return spark.read.schema(TABLES[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables; a missing column fails."""
    check_parquet_schema(spark, table_path(data_dir, name), name)
    return read_table(spark, table_path(data_dir, name), name)
