"""Temperature series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import sliding_windows, strictly_monotone


def rising_windows(temperatures: DataFrame, size: int = 3, step: int = 60) -> DataFrame:
    """Windows of readings at t, t+step, ... whose temperatures strictly rise.

    ``temperatures``: (ts seconds, temperature). Windows overlap; a gap or an
    equal value breaks one. The series has no key, so windows are built by
    grouping on their start instead of ordering the whole series in one task.
    """
    windows = sliding_windows(
        temperatures, [], "ts", "temperature", size, step, name="temperatures"
    )
    return windows.where(strictly_monotone(F.col("temperatures"), rising=True)).select(
        F.col("ts").alias("start_ts"), "temperatures"
    )
