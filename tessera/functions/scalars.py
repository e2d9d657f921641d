"""Scalar column expressions used by several queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_slot(hour: Column, width: int = 4) -> Column:
    """Label of the ``width``-hour slot holding ``hour``, e.g. ``ts[4-7]``."""
    lo = hour - F.pmod(hour, F.lit(width))
    return F.format_string("ts[%d-%d]", lo, lo + (width - 1))


def minute_of_epoch(date: Column, hour: Column, minute: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a date plus hour and minute."""
    return F.unix_date(date).cast("bigint") * 1440 + hour * 60 + minute


def exact_kwh(col: Column) -> Column:
    """A reading as an exact decimal (eighteen places), null counted as 0.

    Sums of doubles depend on the order in which partitions arrive, so equal
    totals computed twice may differ in their last bit; decimal sums do not,
    which keeps threshold and equality tests stable.
    """
    return F.coalesce(col.cast("decimal(38,18)"), F.lit(0).cast("decimal(38,18)"))
