"""Whole batch jobs over domains that arrive as comma-separated text files.

Each job reads its files by a fixed schema, fails on a malformed line, and
writes each result as text lines into a new folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import astronomy, datacenters, films, forum, meetings, series, temperatures
from tessera.plans._output import write_one, write_two
from tessera.session import read_once
from tessera.sources.text import read_text_table


def datacenter_report_job(
    spark: SparkSession, power: str, centers: str, out1: str, out2: str, min_kwh: float = 1000.0, share: float = 0.9, year: int = 2021
) -> DataFrame:
    """Dates with high consumption in most data centres into ``out1``; leading continents into ``out2``."""
    consumed, places = read_text_table(spark, power, "dc_power"), read_text_table(spark, centers, "data_centers")
    dates = datacenters.dc_widespread_high_dates(consumed, places, min_kwh, share)
    leading = datacenters.dc_leading_continents(consumed, places, year)
    return write_two(spark, dates.select(F.date_format("date", "yyyy/MM/dd").alias("date")), leading, out1, out2)


def astronomy_report_job(
    spark: SparkSession, objects: str, observations: str, out1: str, out2: str, from_year: int = 2023, fewer_than: int = 10
) -> DataFrame:
    """Observations per relevant object, most observed first, into ``out1``; rarely observed ones into ``out2``.

    Both results start from the same rows, so each file is read and parsed once.
    """
    neo = read_text_table(spark, objects, "neo_objects").select("neo_id", "dimension", "already_fallen")
    seen = astronomy.observations_from(read_text_table(spark, observations, "observations"), from_year)
    seen = seen.select("neo_id", "observatory_id", "observed_at")
    with read_once(neo, seen):
        counts = astronomy.neo_observation_counts(neo, seen, from_year)
        return write_two(spark, counts, astronomy.neo_rarely_observed(neo, seen, from_year, fewer_than), out1, out2)


def meetings_report_job(
    spark: SparkSession, meetings_file: str, users: str, invitations: str, out1: str, out2: str, plan: str = "Business"
) -> DataFrame:
    """Meeting durations per organiser into ``out1``; meetings by number of invitations into ``out2``."""
    held, people = read_text_table(spark, meetings_file, "meetings"), read_text_table(spark, users, "users")
    invited = read_text_table(spark, invitations, "invitations")
    durations = meetings.organizer_duration_stats(held, people, plan)
    return write_two(spark, durations, meetings.organizer_meeting_sizes(held, people, invited, plan=plan), out1, out2)


def series_report_job(
    spark: SparkSession, tv_series: str, episodes: str, watched: str, out1: str, out2: str, genre: str = "Comedy"
) -> DataFrame:
    """Mean episodes per season for series of a genre into ``out1``; viewers of every season into ``out2``."""
    shows, parts = read_text_table(spark, tv_series, "tv_series"), read_text_table(spark, episodes, "episodes")
    viewers = series.viewers_of_every_season(read_text_table(spark, watched, "episodes_watched"), parts)
    return write_two(spark, series.series_avg_episodes(parts, shows, genre), viewers, out1, out2)


def films_report_job(
    spark: SparkSession, views: str, movies: str, preferences: str, out1: str, out2: str, threshold: float = 0.5, min_views: int = 5
) -> DataFrame:
    """Users with misleading profiles into ``out1``; the genres they really watch into ``out2``."""
    files = [read_text_table(spark, path, name) for path, name in ((views, "film_views"), (movies, "movies"), (preferences, "preferences"))]
    profiles = films.misleading_profiles(*files, threshold)
    return write_two(spark, profiles, films.misleading_genres(*files, threshold, min_views), out1, out2)


def forum_report_job(spark: SparkSession, questions: str, answers: str, out: str) -> DataFrame:
    """Every question with its texts and its answers into ``out``; either list may be empty."""
    # The reader takes an empty field for null, but here it is an empty text.
    asked, answered = (
        read_text_table(spark, path, name).select("question_id", F.coalesce("text", F.lit("")).alias("text"))
        for path, name in ((questions, "questions"), (answers, "answers"))
    )
    return write_one(spark, forum.questions_with_answers(asked, answered), out)


def temperature_report_job(spark: SparkSession, readings: str, out: str, size: int = 3, step: int = 60) -> DataFrame:
    """Windows of readings ``step`` seconds apart with strictly rising temperature into ``out``."""
    return write_one(spark, temperatures.rising_windows(read_text_table(spark, readings, "temperatures"), size, step), out)
