"""Fixed schemas of the input tables.

Every reader in the library applies one of these schemas instead of inferring
one, so a file with a missing or retyped column fails at read time rather than
producing silently different results later in the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SENSOR_READINGS = _schema(
    ("sensor_id", StringType()),
    ("reading_date", DateType()),
    ("pm10", DoubleType()),
)

STATION_READINGS = _schema(
    ("station_id", LongType()),
    ("reading_date", DateType()),
    ("hour", IntegerType()),
    ("minute", IntegerType()),
    ("bikes", IntegerType()),
    ("free_slots", IntegerType()),
)

STATION_NEIGHBORS = _schema(
    ("station_id", LongType()),
    ("neighbors", ArrayType(LongType())),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
)

PRODUCT_UNITS = _schema(
    ("product_id", StringType()),
    ("sale_date", DateType()),
    ("units", IntegerType()),
)

# Prices and the first and last day on which each is valid.
PRICES = _schema(
    ("product_id", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("price", DoubleType()),
)

JOB_POSTINGS = _schema(
    ("job_id", LongType()),
    ("title", StringType()),
    ("country", StringType()),
)

JOB_OFFERS = _schema(
    ("offer_id", LongType()),
    ("job_id", LongType()),
    ("salary", DoubleType()),
    ("status", StringType()),
    ("ssn", StringType()),
)

JOB_CONTRACTS = _schema(
    ("contract_id", LongType()),
    ("offer_id", LongType()),
    ("contract_date", DateType()),
    ("contract_type", StringType()),
)

PURCHASES = _schema(
    ("sold_at", TimestampNTZType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("price", DoubleType()),
)

CATALOGUE = _schema(
    ("item_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("still_in_production", BooleanType()),
)

HOUSES = _schema(
    ("house_id", LongType()),
    ("city", StringType()),
    ("country", StringType()),
    ("size_sqm", DoubleType()),
    ("year_built", IntegerType()),
)

HOUSE_POWER = _schema(
    ("house_id", LongType()),
    ("reading_date", DateType()),
    ("kwh", DoubleType()),
)

_TYPES = {"int": IntegerType(), "long": LongType(), "double": DoubleType(), "date": DateType()}


def _text_file(fields: str) -> StructType:
    """Columns of a text file in their order, each text unless a type follows its name."""
    pairs = [field.split() for field in fields.split(",")]
    return _schema(*((name, _TYPES[kind[0]] if kind else StringType()) for name, *kind in pairs))


# Tables that arrive only as text files.
TEXT_FILES: dict[str, StructType] = {
    "dc_power": _text_file("dc_id long, date date, kwh double"),
    "data_centers": _text_file("dc_id long, company, city, country, continent"),
    "neo_objects": _text_file("neo_id long, dimension double, strength, already_fallen"),
    "observations": _text_file("neo_id long, observatory_id long, observed_at date, latitude, longitude, distance"),
    "meetings": _text_file("meeting_id long, title, start_time, duration int, organizer_id long"),
    "users": _text_file("user_id long, name, surname, date_of_birth, pricing_plan"),
    "invitations": _text_file("meeting_id long, user_id long, accepted"),
    "tv_series": _text_file("series_id, title, genre"),
    "episodes": _text_file("series_id, season int, episode long, title, air_date"),
    "episodes_watched": _text_file("customer_id long, started_at, series_id, season int, episode"),
    "film_views": _text_file("user_id long, movie_id long"),
    "movies": _text_file("movie_id long, title, genre"),
    "preferences": _text_file("user_id long, genre"),
    "questions": _text_file("question_id long, date, text"),
    "answers": _text_file("answer_id, question_id long, date, text"),
    "temperatures": _text_file("ts long, temperature double"),
}

TABLES: dict[str, StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "station_readings": STATION_READINGS,
    "station_neighbors": STATION_NEIGHBORS,
    "products": PRODUCTS,
    "product_units": PRODUCT_UNITS,
    "prices": PRICES,
    "job_postings": JOB_POSTINGS,
    "job_offers": JOB_OFFERS,
    "job_contracts": JOB_CONTRACTS,
    "purchases": PURCHASES,
    "catalogue": CATALOGUE,
    "houses": HOUSES,
    "house_power": HOUSE_POWER,
}

# Text layout of the tables that arrive as comma-separated lines: the date
# format of their date columns and the first field of an optional header line.
TEXT_DATE_FORMAT: dict[str, str] = {
    "product_units": "yyyy/MM/dd",
    "prices": "yyyy/MM/dd",
    "dc_power": "yyyy/MM/dd",
}
TEXT_HEADER_TOKEN: dict[str, str] = {
    "job_offers": "OfferID",
}
