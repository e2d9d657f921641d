"""Web server log queries over raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.filters import contains_text
from tessera.plans._output import emit_lines
from tessera.sources.text import read_lines


def log_lines_matching(lines: DataFrame, text: str = "google") -> DataFrame:
    """Lines containing ``text`` with case ignored; repeated lines all kept."""
    return lines.where(contains_text("line", text)).select("line")


def log_distinct_clients(lines: DataFrame, text: str = "www.google.com") -> DataFrame:
    """Distinct client addresses (text before the first ``-``, trimmed) of matching lines."""
    ip = F.trim(F.substring_index(F.col("line"), "-", 1))
    return log_lines_matching(lines, text).select(ip.alias("ip")).distinct()


def run_log_lines_matching(
    spark: SparkSession, log_path: str, out: str | None = None, text: str = "google"
) -> DataFrame:
    return emit_lines(log_lines_matching(read_lines(spark, log_path), text), out)


def run_log_distinct_clients(
    spark: SparkSession, log_path: str, out: str | None = None, text: str = "www.google.com"
) -> DataFrame:
    return emit_lines(log_distinct_clients(read_lines(spark, log_path), text), out)
