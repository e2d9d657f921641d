"""Writing query results as text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_folder, path_exists
from tessera.sources.text import read_lines, write_key_value, write_lines


def emit_lines(df: DataFrame, out: str | None) -> DataFrame:
    """Write ``df`` as comma-joined lines into ``out`` when given; return ``df``."""
    if out is not None:
        write_lines(df, out)
    return df


def emit_key_value(
    df: DataFrame, out: str | None, key: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` as ``key<TAB>values`` lines into ``out`` when given; return ``df``."""
    if out is not None:
        write_key_value(df, out, key, list(values or []))
    return df


def write_two(
    spark: SparkSession, first: DataFrame, second: DataFrame, out1: str, out2: str
) -> DataFrame:
    """Write two results as lines into new folders, and return all lines with their folder's number."""
    if out1.rstrip("/") == out2.rstrip("/"):
        raise ValueError(f"both results would go to {out1}")
    taken = [p for p in (out1, out2) if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output folder already exists: {', '.join(taken)}")
    write_lines(first, out1)
    write_lines(second, out2)
    return read_lines(spark, out1).select(F.lit(1).alias("output"), "line").unionByName(
        read_lines(spark, out2).select(F.lit(2).alias("output"), "line")
    )


def write_one(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write ``rows`` as lines into the new folder ``out`` and return them.

    They are computed once: stored under the session's checkpoint folder, from
    where both the lines and the returned table come.
    """
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    stored = fresh_folder(spark, "report")
    rows.write.parquet(stored)
    result = spark.read.schema(rows.schema).parquet(stored)
    write_lines(result, out)
    return result
