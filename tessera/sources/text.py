"""Line-based text sources and sinks.

Results can be written as comma-joined lines or as ``key<TAB>value`` lines,
and comma-separated input without quoting can be read by a fixed schema.
Malformed input never degrades into nulls: the readers run in ``FAILFAST``
mode, so a short line, a surplus field, or a bad number or date stops the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.text import value_text
from tessera.sources.schemas import TABLES, TEXT_DATE_FORMAT, TEXT_FILES, TEXT_HEADER_TOKEN


# A plain or scientific number, or an empty field.
_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)?$"


def _csv_options(date_format: str | None) -> dict[str, str]:
    options = {
        "sep": ",",
        # An empty quote character switches quoting off: quotes stay literal text.
        "quote": "",
        "escape": "",
        "mode": "FAILFAST",
        "header": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    options["dateFormat"] = date_format or "yyyy-MM-dd"
    options["enableDateTimeParsingFallback"] = "false"
    return options


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_format: str | None = None,
    header_token: str | None = None,
) -> DataFrame:
    """Comma-separated text without quoting, cast field by field to ``schema``.

    An empty field is null. When ``header_token`` is given, every line whose
    first field equals it is a header and is dropped, wherever it occurs; a
    reader-level ``header`` option would instead drop the first line of every
    file, data or not.
    """
    lines = spark.read.text(path)
    fields = F.split("value", ",")
    if header_token is not None:
        lines = lines.where(F.get(fields, F.lit(0)) != F.lit(header_token))
    # The parser takes forms like "5.0d" for numbers and skips blank lines.
    numbers = [F.get(fields, F.lit(i)) for i, f in enumerate(schema.fields) if isinstance(f.dataType, DoubleType)]
    sound = reduce(Column.__and__, [n.rlike(_NUMBER) for n in numbers], F.col("value") != "")
    checked = F.when(sound, True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), "value")).cast("boolean"))
    parsed = lines.where(checked).select(F.from_csv("value", schema.simpleString(), _csv_options(date_format)).alias("row"))
    # The test for null makes Spark parse every line, whichever columns are used.
    return parsed.where(F.col("row").isNotNull()).select("row.*")


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a comma-separated text copy of table ``name`` by its fixed schema."""
    if name == "station_neighbors":
        return read_neighbor_lists(spark, path)
    return read_delimited(
        spark,
        path,
        TABLES[name] if name in TABLES else TEXT_FILES[name],
        date_format=TEXT_DATE_FORMAT.get(name),
        header_token=TEXT_HEADER_TOKEN.get(name),
    )


def read_neighbor_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``station,neighbour neighbour ...`` lines into (station_id, neighbors).

    The neighbour field is split on single spaces; an empty field gives an
    empty list, never a list holding an empty value. A non-numeric id fails
    the cast and with it the job.
    """
    raw_schema = StructType(
        [StructField("station_id", LongType()), StructField("neighbors", StringType())]
    )
    raw = read_delimited(spark, path, raw_schema)
    ids = F.split(F.col("neighbors"), " ").cast(ArrayType(LongType()))
    neighbors = F.when(
        F.col("neighbors").isNull() | (F.col("neighbors") == ""),
        F.array().cast(ArrayType(LongType())),
    ).otherwise(ids)
    return raw.select("station_id", neighbors.alias("neighbors"))


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines; a line without a tab is all key, value null."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias("key"),
        F.when(F.size(parts) > 1, parts.getItem(1)).alias("value"),
    )


def lines_of(df: DataFrame, sep: str = ",") -> DataFrame:
    """Each row as one text line: fields joined by ``sep``, null as an empty field."""
    fields = [value_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def key_value_lines_of(df: DataFrame, key: str, values: list[str] | None = None) -> DataFrame:
    """Rows as ``key<TAB>v1,v2`` lines, or the key alone when there are no values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key_text = value_text(F.col(key), types[key])
    if not values:
        return df.select(key_text.alias("line"))
    value_texts = [value_text(F.col(v), types[v]) for v in values]
    return df.select(F.concat_ws("\t", key_text, F.concat_ws(",", *value_texts)).alias("line"))


def write_lines(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write one comma-joined line per row; fails if ``path`` already exists.

    For a sorted ``df`` the sort range-partitions the rows, so part files follow
    the order of the partitions and lines inside each file follow the sort.
    """
    lines_of(df, sep).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, path: str, key: str, values: list[str] | None = None) -> None:
    """Write ``key<TAB>value`` lines, or bare keys; fails if ``path`` exists."""
    key_value_lines_of(df, key, values).write.mode("errorifexists").text(path)
