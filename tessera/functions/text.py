"""Column expressions that render typed values as text for line-based output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def double_text(col: Column) -> Column:
    """Shortest decimal form of a double with at least one fractional digit.

    Spark's own cast already gives the shortest round-trip digits ("50.0",
    "115400.25") but switches to scientific notation outside [1e-3, 1e7).
    There the point is moved by the exponent instead, so the digits stay the
    same and every line reads as a plain decimal number.
    """
    plain = col.cast("string")
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    # "-1.25E-5" has the digits 125 and the exponent -5; "1.0E7" has the digit 1.
    digits = F.regexp_replace(F.regexp_replace(plain, "^-|E.*$|\\.", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(plain, "E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~plain.contains("E"), plain).when(exponent < 0, small).otherwise(large)


def value_text(col: Column, dtype: DataType) -> Column:
    """Text of a value for a comma- or tab-separated line; null becomes empty."""
    if isinstance(dtype, (DoubleType, FloatType)):
        text = double_text(col.cast("double"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))
