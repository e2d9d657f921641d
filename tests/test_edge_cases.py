"""Boundaries, ties, empty inputs and repeated rows on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import as_bag, rows_of
from tessera.operators.joins import covers_all, left_anti_rows
from tessera.operators.windows import period_change
from tessera.plans import (
    astronomy,
    datacenters,
    energy,
    films,
    forum,
    meetings,
    products,
    purchases,
    recruitment,
    sensors,
    stations,
    temperatures,
    weblogs,
)
from tessera.sources.schemas import (
    CATALOGUE,
    HOUSE_POWER,
    HOUSES,
    JOB_CONTRACTS,
    JOB_OFFERS,
    JOB_POSTINGS,
    PRODUCT_UNITS,
    PRODUCTS,
    PURCHASES,
    SENSOR_READINGS,
    STATION_NEIGHBORS,
    STATION_READINGS,
)

D = dt.date
T = dt.datetime


def readings(spark, rows):
    return spark.createDataFrame(rows, SENSOR_READINGS)


def test_sensor_aggregates_on_empty_input_give_one_null_row(spark):
    empty = readings(spark, [])
    assert rows_of(sensors.sensor_max(empty)) == [(None,)]
    assert rows_of(sensors.sensor_mean(empty)) == [(None,)]
    assert rows_of(sensors.sensor_max_readings(empty)) == []


def test_critical_limit_is_strict_and_repeats_count(spark):
    df = readings(
        spark,
        [
            ("A", D(2020, 1, 2), 50.0),
            ("A", D(2020, 1, 1), 50.1),
            ("A", D(2020, 1, 1), 50.1),
            ("B", D(2020, 1, 1), None),
            ("C", D(2020, 1, 3), -1.0),
            ("C", D(2020, 1, 3), 70.0),
        ],
    )
    assert as_bag(rows_of(sensors.sensor_repeat_critical(df))) == [("A", 2)]
    assert as_bag(rows_of(sensors.sensor_critical_dates(df))) == [
        ("A", ("2020-01-01", "2020-01-01")),
        ("C", ("2020-01-03",)),
    ]
    assert as_bag(rows_of(sensors.sensor_critical_dates_all(df))) == [
        ("A", ("2020-01-01", "2020-01-01")),
        ("B", ()),
        ("C", ("2020-01-03",)),
    ]
    assert rows_of(sensors.sensor_critical_ranking(df)) == [("A", 2), ("C", 1)]
    assert rows_of(sensors.sensor_top_values(df, k=2)) == [(70.0,), (50.1,)]


def test_sensor_ranking_ties_break_by_id_as_text(spark):
    df = readings(spark, [("s10", D(2020, 1, 1), 60.0), ("s9", D(2020, 1, 1), 60.0)])
    assert rows_of(sensors.sensor_top_critical(df, k=1)) == [("s10", 1)]


def test_max_readings_keep_ties_and_repeats(spark):
    df = readings(
        spark,
        [("A", D(2020, 1, 1), 9.0), ("A", D(2020, 1, 1), 9.0), ("B", D(2020, 1, 2), 9.0), ("B", D(2020, 1, 3), 1.0)],
    )
    assert len(rows_of(sensors.sensor_max_readings(df))) == 3
    assert as_bag(rows_of(sensors.sensor_max_dates(df))) == [("2020-01-01",), ("2020-01-02",)]


def station_rows(spark, rows):
    return spark.createDataFrame(rows, STATION_READINGS)


def test_station_share_counts_copies_once_and_is_strict(spark):
    d = D(2024, 3, 1)
    rows = [
        (1, d, 0, 0, 5, 0),
        (1, d, 0, 0, 5, 0),
        (1, d, 0, 0, 5, 0),
        (1, d, 0, 15, 5, 9),
        (2, d, 4, 0, 5, 1),
        (2, d, 4, 15, 5, 2),
        (2, d, 4, 30, 5, 2),
        (2, d, 4, 45, 5, 2),
        (2, d, 5, 0, 5, 5),
        (3, d, 3, 0, 5, None),
        (3, d, 3, 15, 5, 0),
    ]
    df = station_rows(spark, rows)
    # station 1: 1 of 2 distinct readings critical; station 2: 4 of 5 is exactly 0.8.
    assert rows_of(stations.station_critical_share(df)) == [(3, 1.0)]
    slots = rows_of(stations.station_slot_critical_share(df))
    assert slots == [("ts[0-3]", 3, 1.0), ("ts[4-7]", 2, 0.8)][:1]


def test_full_with_neighbors(spark):
    d = D(2024, 3, 1)
    df = station_rows(
        spark,
        [
            (1, d, 1, 0, 0, 0),
            (1, d, 1, 0, 0, 0),
            (2, d, 1, 0, 0, 0),
            (3, d, 1, 0, 0, 0),
            (1, d, 11, 0, 0, 0),
            (2, d, 11, 0, 0, 3),
            (4, d, 1, 0, 0, 0),
            (5, d, 1, 0, 0, 0),
        ],
    )
    nb = spark.createDataFrame([(1, [2, 3, 3]), (2, [1]), (4, []), (3, [9])], STATION_NEIGHBORS)
    got = as_bag(rows_of(stations.station_full_with_neighbors(df, nb)))
    # Station 1 twice (repeated row), station 2 once; 3's neighbour never full,
    # 4 has an empty list, 5 has no list.
    assert got == as_bag([(1, "2024-03-01", 1, 0, 0, 0)] * 2 + [(2, "2024-03-01", 1, 0, 0, 0)])


def test_emptying_windows_cross_midnight_and_need_strict_fall(spark):
    rows = [
        (1, D(2024, 3, 1), 23, 30, 9, 0),
        (1, D(2024, 3, 1), 23, 45, 7, 0),
        (1, D(2024, 3, 1), 23, 45, 7, 0),
        (1, D(2024, 3, 2), 0, 0, 5, 0),
        (1, D(2024, 3, 2), 0, 15, 5, 0),
        (1, D(2024, 3, 2), 0, 30, 4, 0),
        (2, D(2024, 3, 1), 0, 0, 3, 0),
        (2, D(2024, 3, 1), 0, 30, 2, 0),
        (2, D(2024, 3, 1), 0, 45, 1, 0),
    ]
    got = rows_of(stations.station_emptying_windows(station_rows(spark, rows)))
    assert got == [(1, "2024-03-01", 23, 30, (9, 7, 5))]


def unit_rows(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_UNITS)


def test_product_years_missing_year_is_zero_and_copies_count_once(spark):
    df = unit_rows(
        spark,
        [
            ("ID1", D(2019, 5, 1), 10),
            ("ID1", D(2021, 5, 1), 5),
            ("ID1", D(2021, 5, 1), 5),
            ("ID1", D(2021, 5, 2), 4),
            ("ID2", D(2019, 1, 1), 3),
            ("ID3", D(2021, 1, 1), None),
            ("ID4", D(2019, 1, 1), 7),
            ("ID4", D(2021, 1, 1), 7),
        ],
    )
    assert as_bag(rows_of(products.products_sales_decreased(df))) == [("ID1",), ("ID2",)]
    best = as_bag(rows_of(products.best_sellers_per_year(df)))
    assert best == [(2019, "ID1"), (2021, "ID1")]


def test_yearly_change_skips_gaps(spark):
    df = unit_rows(
        spark,
        [("A", D(2019, 1, 1), 5), ("A", D(2020, 1, 1), 3), ("A", D(2022, 1, 1), 9), ("A", D(2023, 1, 1), None)],
    )
    assert as_bag(rows_of(products.product_yearly_change(df))) == [("A", 2020, 3, -2), ("A", 2023, 0, -9)]


def test_unsold_and_bands(spark):
    listed = spark.createDataFrame(
        [("ID1", "n", "x"), ("ID2", "n", "x"), ("ID3", None, None), ("ID4", "n", "y")], PRODUCTS
    )
    units = unit_rows(
        spark,
        [("ID1", D(2021, 3, 1), 0), ("ID2", D(2021, 3, 1), 1000), ("ID4", D(2020, 3, 1), 10001), ("ID9", D(2021, 1, 1), 5)],
    )
    assert as_bag(rows_of(products.products_unsold_in_year(listed, units))) == [
        ("ID1", "x"),
        ("ID3", None),
        ("ID4", "y"),
    ]
    assert as_bag(rows_of(products.category_units_bands(listed, units))) == [("x", 1, 1, 0), ("y", 0, 0, 1)]


def test_largest_categories_keep_ties(spark):
    listed = spark.createDataFrame(
        [("1", "a", "A"), ("2", "b", "B"), ("3", "c", None), ("4", "d", None), ("5", "e", None)], PRODUCTS
    )
    assert as_bag(rows_of(products.largest_categories(listed))) == [("A",), ("B",)]


def test_recruitment_status_compares_as_stored(spark):
    # Candidate numbers are made up for the test.
    offers = spark.createDataFrame(
        [(i, 1, 150000.0, "Rejected", "X") for i in range(10)]
        + [(10, 1, 100000.0, "Rejected", "X"), (11, 1, 200000.0, "accepted", "X"), (12, 1, 200000.0, "Rejected ", "X")]
        + [(20 + i, 2, 150000.0, "Rejected", "X") for i in range(12)]
        + [(40, 2, None, "Accepted", "X"), (41, 3, 90000.0, "Accepted", "X"), (42, 3, None, None, "X")],
        JOB_OFFERS,
    )
    assert rows_of(recruitment.jobs_only_rejected(offers)) == [(1, 10)]
    postings = spark.createDataFrame([(1, "Dev", "IT"), (2, "Dev", "FR"), (3, "Ops", "FR"), (4, "Ops", "DE")], JOB_POSTINGS)
    counts = as_bag(rows_of(recruitment.job_offer_status_counts(postings, offers)))
    assert counts == [(1, 0, 11, 2), (2, 1, 12, 0), (3, 1, 0, 1), (4, 0, 0, 0)]
    assert rows_of(recruitment.top_salary_countries(postings, offers)) == [("FR", 90000.0)]
    assert as_bag(rows_of(recruitment.offer_acceptance_by_country(postings, offers))) == [
        ("FR", 2, 12, round(2 / 14, 6)),
        ("IT", 0, 11, 0.0),
    ]
    contracts = spark.createDataFrame(
        [(1, 40, D(2020, 1, 1), None), (2, 41, D(2020, 1, 1), None), (3, 11, D(2020, 1, 1), None), (4, 99, D(2020, 1, 1), None)],
        JOB_CONTRACTS,
    )
    assert as_bag(rows_of(recruitment.country_top_titles(postings, offers, contracts))) == [
        ("FR", "Dev", 1),
        ("FR", "Ops", 1),
    ]
    assert as_bag(rows_of(recruitment.contracts_without_accepted_offer(offers, contracts))) == [
        (3, 11, "accepted", "not_accepted"),
        (4, 99, None, "missing_offer"),
    ]


def purchase_rows(spark, rows):
    return spark.createDataFrame(rows, PURCHASES)


def test_top_buyers_when_a_year_is_empty_everyone_qualifies(spark):
    df = purchase_rows(spark, [(T(2022, 1, 1), 1, 1, 1.0), (T(2022, 1, 2), 1, 2, 1.0), (T(2022, 3, 1), 2, 1, None)])
    assert as_bag(rows_of(purchases.top_buyers_any_year(df))) == [(1,), (2,)]
    df2 = purchase_rows(
        spark,
        [(T(2022, 1, 1), 1, 1, 1.0), (T(2022, 1, 2), 1, 2, 1.0), (T(2023, 1, 1), 2, 1, 1.0), (T(2024, 1, 1), 3, 1, 1.0)],
    )
    assert as_bag(rows_of(purchases.top_buyers_any_year(df2))) == [(1,), (2,)]


def test_distinct_items_range_includes_whole_end_day(spark):
    df = purchase_rows(
        spark,
        [(T(2023, 12, 21, 23, 59), 1, 1, 1.0), (T(2023, 12, 22, 0, 0), 1, 2, 1.0), (T(2020, 1, 1), 1, 1, 1.0)],
    )
    assert rows_of(purchases.users_many_distinct_items(df, min_items=1)) == [(1,)]
    assert rows_of(purchases.users_many_distinct_items(df, min_items=2)) == []


def test_category_top_items_flags_unsold_categories(spark):
    cat = spark.createDataFrame(
        [(1, "a", "X", True), (2, "b", "X", None), (3, "c", "Y", False), (4, "d", "Z", True)], CATALOGUE
    )
    df = purchase_rows(
        spark,
        [
            (T(2022, 1, 1), 1, 1, 1.0),
            (T(2022, 1, 1), 1, 1, 1.0),
            (T(2023, 1, 1), 2, 2, 1.0),
            (T(2021, 1, 1), 3, 3, 1.0),
            (T(2022, 1, 1), 3, 77, 1.0),
        ],
    )
    assert as_bag(rows_of(purchases.category_top_items(df, cat))) == [
        ("X", "1"),
        ("X", "2"),
        ("Y", "NoPurchases"),
        ("Z", "NoPurchases"),
    ]
    freq = as_bag(rows_of(purchases.user_category_frequencies(df, cat)))
    assert freq == [(1, (("X", 2),)), (2, (("X", 1),)), (3, (("Y", 1),))]
    assert rows_of(purchases.users_buying_every_category(df, cat)) == []
    assert rows_of(purchases.users_buying_every_category(df.limit(0), cat)) == []


def test_distinct_rows_treat_null_prices_as_equal(spark):
    df = purchase_rows(spark, [(T(2022, 1, 1), 1, 1, None), (T(2022, 1, 1), 1, 1, None), (T(2022, 1, 1), 1, 1, 2.0)])
    assert len(rows_of(purchases.purchases_distinct_rows(df))) == 2


def house_rows(spark):
    return spark.createDataFrame(
        [
            (1, "Torino", "IT", 50.0, 1990),
            (2, "Torino", "IT", 60.0, 1990),
            (3, "Aosta", "IT", 10.0, None),
            (4, "Aosta", "FR", None, None),
            (5, "Zürich", "CH", 59.9, 2000),
        ],
        HOUSES,
    )


def test_city_tie_goes_to_first_name(spark):
    got = rows_of(energy.city_most_small_houses(house_rows(spark)))
    assert got == [("Aosta", 1)]


def test_heavy_users_divide_by_365_and_ignore_unknown_houses(spark):
    power = spark.createDataFrame(
        [(1, D(2022, 1, 1), 10951.0), (1, D(2022, 1, 1), 10951.0), (5, D(2022, 1, 1), 10950.0), (9, D(2022, 1, 1), 1e9)],
        HOUSE_POWER,
    )
    got = as_bag(rows_of(energy.countries_without_heavy_users(house_rows(spark), power)))
    assert got == [("CH",), ("FR",)]


def test_decreases_need_consecutive_years(spark):
    power = spark.createDataFrame(
        [
            (1, D(2021, 1, 1), 10.0),
            (1, D(2022, 1, 1), 9.0),
            (2, D(2021, 1, 1), 10.0),
            (2, D(2023, 1, 1), 1.0),
            (3, D(2021, 1, 1), None),
            (3, D(2022, 1, 1), 0.0),
        ],
        HOUSE_POWER,
    )
    assert as_bag(rows_of(energy.cities_few_decreases(house_rows(spark), power, max_houses=0))) == [
        ("Aosta",),
        ("Zürich",),
    ]
    change = as_bag(rows_of(energy.house_power_yearly_change(power)))
    assert change == [(1, 2022, 9.0, -1.0), (3, 2022, 0.0, 0.0)]


def test_rising_quarters_count_missing_quarters_as_zero(spark):
    rows = [(1, D(2022, m, 1), 1.0) for m in (1, 4, 7)] + [(1, D(2021, 10, 1), 5.0), (2, D(2022, 1, 1), 1.0)]
    power = spark.createDataFrame(rows, HOUSE_POWER)
    got = rows_of(energy.houses_rising_quarters(house_rows(spark), power))
    assert got == [(1, "Torino")]


def test_monthly_stats_skip_nulls(spark):
    power = spark.createDataFrame(
        [(1, D(2022, 1, 1), 2.0), (1, D(2022, 1, 2), 4.0), (1, D(2022, 1, 2), 4.0), (1, D(2022, 1, 3), None), (1, D(2022, 2, 3), None)],
        HOUSE_POWER,
    )
    assert rows_of(energy.house_monthly_stats(power)) == [(1, "2022-01-01", 2.0, 4.0, 3.0)]


def test_log_matching_is_literal_and_case_blind(spark):
    # Addresses and hosts are made up for the test.
    lines = spark.createDataFrame(
        [("1.2.3.4 - x GET WWW.Google.com",), ("5.6.7.8 - y wwwXgoogleXcom",), ("1.2.3.4 - z www.google.com",)], "line string"
    )
    assert len(rows_of(weblogs.log_lines_matching(lines))) == 3
    assert rows_of(weblogs.log_distinct_clients(lines)) == [("1.2.3.4",)]


def test_questions_and_answers_keep_both_sides(spark):
    q = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "question_id bigint, text string")
    a = spark.createDataFrame([(1, "z"), (3, "y"), (3, None), (3, "y")], "question_id bigint, text string")
    got = as_bag(rows_of(forum.questions_with_answers(q, a)))
    assert got == [(1, ("a", "b"), ("z",)), (2, ("c",), ()), (3, (), ("y", "y", None))]


def test_misleading_profiles_threshold_is_strict(spark):
    watched = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 10), (2, 11), (2, 11), (3, 99)] + [(4, 11)] * 5, "user_id bigint, movie_id bigint"
    )
    movies = spark.createDataFrame([(10, "Drama"), (11, "Horror")], "movie_id bigint, genre string")
    prefs = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (2, "Drama")], "user_id bigint, genre string")
    assert as_bag(rows_of(films.misleading_profiles(watched, movies, prefs))) == [(2,), (4,)]
    assert rows_of(films.misleading_genres(watched, movies, prefs)) == [(4, "Horror")]


def test_rising_windows_need_exact_steps(spark):
    temps = spark.createDataFrame(
        [(0, 1.0), (60, 2.0), (120, 3.0), (180, 3.0), (240, 4.0), (300, 5.0), (360, 6.0)], "ts bigint, temperature double"
    )
    assert rows_of(temperatures.rising_windows(temps)) == [(0, (1.0, 2.0, 3.0))] + [(180, (3.0, 4.0, 5.0)), (240, (4.0, 5.0, 6.0))]


def test_data_centre_thresholds(spark):
    power = spark.createDataFrame(
        [(1, D(2021, 1, 1), 1000.0), (1, D(2020, 1, 1), 999.0), (2, D(2021, 1, 1), 5.0), (3, D(2021, 1, 1), 2000.0)],
        "dc_id bigint, date date, kwh double",
    )
    assert as_bag(rows_of(datacenters.dc_more_high_days(power))) == [(1,), (3,)]
    centers = spark.createDataFrame([(1, "EU"), (2, "EU"), (3, "AS")], "dc_id bigint, continent string")
    # floor(0.9 * 3) = 2 centres needed.
    assert rows_of(datacenters.dc_widespread_high_dates(power, centers)) == [("2021-01-01",)]
    # EU leads in centres, AS in mean consumption: nobody leads in both.
    assert rows_of(datacenters.dc_leading_continents(power, centers)) == []
    # Without centre 2 the continents tie on centres and AS has the top mean.
    assert rows_of(datacenters.dc_leading_continents(power.where("dc_id <> 2"), centers)) == [("AS",)]


def test_meeting_tie_goes_to_last_id_as_text(spark):
    inv = spark.createDataFrame([(9, 1, "Yes"), (10, 1, "Yes"), (10, 2, "No")], "meeting_id bigint, user_id bigint, accepted string")
    assert rows_of(meetings.meeting_most_accepted(inv)) == [(9, 1)]


def test_meeting_sizes_count_meetings_without_invitations_as_small(spark):
    m = spark.createDataFrame([(1, 30, 7), (2, 60, 7), (3, 10, 8)], "meeting_id bigint, duration int, organizer_id bigint")
    u = spark.createDataFrame([(7, "Business"), (8, "Free")], "user_id bigint, pricing_plan string")
    inv = spark.createDataFrame([(2, i, "No") for i in range(5)], "meeting_id bigint, user_id bigint, accepted string")
    assert rows_of(meetings.organizer_meeting_sizes(m, u, inv)) == [(7, 1, 1, 0)]
    assert rows_of(meetings.organizer_duration_stats(m, u)) == [(7, 45.0, 60, 30)]


def test_every_season_is_set_containment(spark):
    episodes = spark.createDataFrame(
        [("S", 1, 1), ("S", 2, 2), ("S", 2, 3), ("S", None, 4)], "series_id string, season int, episode bigint"
    )
    watched = spark.createDataFrame(
        [(1, "S", 1), (1, "S", 2), (1, "S", 2), (2, "S", 1), (2, "S", 9)], "customer_id bigint, series_id string, season int"
    )
    assert rows_of(covers_all(watched, episodes, "series_id", "customer_id", "season")) == [("S", 1)]


def test_neo_unseen_objects_are_flagged(spark):
    neo = spark.createDataFrame(
        [(1, 10, "False"), (2, 10, "True"), (3, 1, "False"), (4, 10, "False")], "neo_id bigint, dimension int, already_fallen string"
    )
    obs = spark.createDataFrame(
        [(1, 5, T(2023, 1, 1)), (1, 5, T(2023, 2, 1)), (1, 6, T(2022, 12, 31, 23, 59)), (3, 5, T(2023, 1, 1))],
        "neo_id bigint, observatory_id bigint, observed_at timestamp_ntz",
    )
    assert rows_of(astronomy.neo_observation_counts(neo, obs)) == [(1, 2)]
    assert as_bag(rows_of(astronomy.neo_rarely_observed(neo, obs))) == [(1, "5"), (4, "None")]


def test_period_change_and_anti_rows(spark):
    df = spark.createDataFrame([(1, 2020, 5), (1, 2021, 7), (1, 2023, 1)], "k int, year int, v int")
    assert rows_of(period_change(df, ["k"], "year", "v")) == [(1, 2021, 7, 2)]
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert rows_of(left_anti_rows(a, b)) == [(1,), (1,)]


def test_approximate_buyers_within_five_percent(spark):
    cat = spark.createDataFrame([(1, "a", "X", True), (2, "b", "Y", True)], CATALOGUE)
    rows = [(T(2022, 1, 1), u, 1 + (u % 2), 1.0) for u in range(20000)]
    df = purchase_rows(spark, rows)
    got = dict(rows_of(purchases.category_distinct_buyers_approx(df, cat)))
    assert got["X"] == pytest.approx(10000, rel=0.05)
    assert got["Y"] == pytest.approx(10000, rel=0.05)


def test_busiest_slots_keep_ties_and_count_copies_once(spark):
    d = D(2024, 3, 1)
    df = station_rows(
        spark,
        [(1, d, 1, 0, 0, 0), (1, d, 1, 0, 0, 0), (1, d, 5, 0, 0, 0), (2, d, 9, 0, 0, 4), (3, d, 2, 0, 0, 0), (3, d, 3, 0, 0, 0)],
    )
    assert as_bag(rows_of(stations.station_busiest_slots(df))) == [
        (1, "ts[0-3]", 1),
        (1, "ts[4-7]", 1),
        (3, "ts[0-3]", 2),
    ]


def test_power_gaps_count_days_without_rows(spark):
    power = spark.createDataFrame(
        [(1, D(2022, 1, 1), 1.0), (1, D(2022, 1, 1), 1.0), (1, D(2022, 1, 5), None), (2, D(2022, 3, 1), 2.0)],
        HOUSE_POWER,
    )
    assert as_bag(rows_of(energy.house_power_gaps(power))) == [
        (1, "2022-01-01", "2022-01-05", 3),
        (2, "2022-03-01", "2022-03-01", 0),
    ]


def test_series_average_counts_rows_over_distinct_seasons(spark):
    from tessera.plans import series

    episodes = spark.createDataFrame(
        [("S", 1, 1), ("S", 2, 2), ("S", 2, 3), ("S", None, 4), ("T", 1, 5)], "series_id string, season int, episode bigint"
    )
    tv = spark.createDataFrame([("S", "Comedy"), ("T", "Drama")], "series_id string, genre string")
    assert rows_of(series.series_avg_episodes(episodes, tv)) == [("S", 2.0)]
    assert as_bag(rows_of(series.series_season_lengths(episodes, long_above=1))) == [("S", 1, 1), ("T", 0, 1)]


def test_monthly_exceedances_count_days_once(spark):
    df = readings(
        spark,
        [
            ("A", D(2020, 1, 1), 51.0),
            ("A", D(2020, 1, 1), 80.0),
            ("A", D(2020, 1, 2), 50.0),
            ("A", D(2020, 1, 31), 60.0),
            ("A", D(2020, 2, 1), 60.0),
            ("B", D(2020, 1, 1), None),
        ],
    )
    assert as_bag(rows_of(sensors.sensor_monthly_exceedances(df))) == [
        ("A", "2020-01-01", 2),
        ("A", "2020-02-01", 1),
    ]


def test_neighbor_pressure_counts_full_neighbours_per_instant(spark):
    d = D(2024, 3, 1)
    df = station_rows(
        spark,
        [(1, d, 1, 0, 0, 0), (1, d, 1, 0, 0, 0), (2, d, 1, 0, 0, 0), (3, d, 1, 0, 0, 2), (1, d, 2, 0, 0, 0), (4, d, 1, 0, 0, 0)],
    )
    nb = spark.createDataFrame([(1, [2, 3, 3]), (2, [1]), (4, [])], STATION_NEIGHBORS)
    assert as_bag(rows_of(stations.station_neighbor_pressure(df, nb))) == [
        (1, "2024-03-01", 1, 0, 2, 1, 0.5),
        (1, "2024-03-01", 2, 0, 2, 0, 0.0),
        (2, "2024-03-01", 1, 0, 1, 1, 1.0),
    ]


def test_item_top_buyer_ties_go_to_smallest_user(spark):
    df = purchase_rows(
        spark,
        [(T(2022, 1, 1), 7, 1, 1.0), (T(2022, 1, 2), 7, 1, 1.0), (T(2022, 1, 3), 3, 1, None), (T(2022, 1, 4), 3, 1, 2.0),
         (T(2022, 1, 5), 9, 1, 1.0), (T(2022, 1, 1), 5, 2, 1.0)],
    )
    assert as_bag(rows_of(purchases.item_top_buyer_share(df))) == [(1, 5, 3, 2, 0.4), (2, 1, 5, 1, 1.0)]
