"""Every query over the project's tables against its reference SQL in DuckDB.

Runs at two scales and on the deliberately dirty copy of the tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from conftest import as_bag, duckdb_rows, rows_of
from tessera.plans import energy, products, purchases, recruitment, sensors, stations

CASES = [
    (sensors, "sensor_max"),
    (sensors, "sensor_top_values"),
    (sensors, "sensor_max_readings"),
    (sensors, "sensor_max_dates"),
    (sensors, "sensor_mean"),
    (sensors, "sensor_max_by_sensor"),
    (sensors, "sensor_repeat_critical"),
    (sensors, "sensor_critical_dates"),
    (sensors, "sensor_critical_dates_all"),
    (sensors, "sensor_critical_ranking"),
    (sensors, "sensor_top_critical"),
    (sensors, "sensor_monthly_exceedances"),
    (stations, "station_critical_share"),
    (stations, "station_slot_critical_share"),
    (stations, "station_full_with_neighbors"),
    (stations, "station_emptying_windows"),
    (stations, "station_busiest_slots"),
    (stations, "station_neighbor_pressure"),
    (products, "largest_categories"),
    (products, "products_sales_decreased"),
    (products, "best_sellers_per_year"),
    (products, "products_unsold_in_year"),
    (products, "product_yearly_change"),
    (products, "category_units_bands"),
    (products, "unlisted_product_days"),
    (recruitment, "jobs_only_rejected"),
    (recruitment, "top_salary_countries"),
    (recruitment, "country_top_titles"),
    (recruitment, "job_offer_status_counts"),
    (recruitment, "contracts_without_accepted_offer"),
    (recruitment, "offer_acceptance_by_country"),
    (purchases, "users_many_distinct_items"),
    (purchases, "top_buyers_any_year"),
    (purchases, "category_top_items"),
    (purchases, "users_buying_every_category"),
    (purchases, "purchases_distinct_rows"),
    (purchases, "category_monthly_revenue_change"),
    (purchases, "buyer_cohort_retention"),
    (stations, "station_full_spells"),
    (purchases, "item_top_buyer_share"),
    (energy, "city_most_small_houses"),
    (energy, "countries_without_heavy_users"),
    (energy, "heavy_cities_per_country"),
    (energy, "countries_with_large_cities"),
    (energy, "houses_rising_quarters"),
    (energy, "cities_few_decreases"),
    (energy, "house_power_compare_years"),
    (energy, "house_power_yearly_change"),
    (energy, "house_monthly_stats"),
    (energy, "house_power_gaps"),
]

ORDERED = {
    "sensor_top_values",
    "sensor_critical_ranking",
    "station_critical_share",
    "station_slot_critical_share",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    run = getattr(module, f"run_{name}")
    sql = getattr(module, f"{name.upper()}_SQL")
    got = rows_of(run(spark, data_dir))
    want = duckdb_rows(data_dir, sql)
    assert as_bag(got) == as_bag(want)
    if name in ORDERED:
        assert got == want


def test_user_category_frequencies_equal_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r[0]: dict(r[1]) for r in purchases.run_user_category_frequencies(spark, data_dir).collect()}
    rows = duckdb_rows(
        data_dir,
        "SELECT p.user_id, c.category FROM purchases p JOIN catalogue c ON c.item_id = p.item_id",
    )
    want: dict[int, dict[str, int]] = {}
    for user, category in rows:
        want.setdefault(user, {}).setdefault(category, 0)
        want[user][category] += 1
    assert got == want


def test_approximate_buyers_within_five_percent_of_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = dict(rows_of(purchases.run_category_distinct_buyers_approx(spark, data_dir)))
    exact = dict(
        duckdb_rows(
            data_dir,
            "SELECT c.category, count(DISTINCT p.user_id) FROM purchases p "
            "JOIN catalogue c ON c.item_id = p.item_id GROUP BY 1",
        )
    )
    assert got.keys() == exact.keys()
    for category, n in exact.items():
        assert abs(got[category] - n) <= 0.05 * n


INVARIANCE = [
    (sensors.sensor_critical_dates_all, ["sensor_readings"]),
    (stations.station_emptying_windows, ["station_readings"]),
    (stations.station_full_with_neighbors, ["station_readings", "station_neighbors"]),
    (products.best_sellers_per_year, ["product_units"]),
    (recruitment.country_top_titles, ["job_postings", "job_offers", "job_contracts"]),
    (purchases.category_top_items, ["purchases", "catalogue"]),
    (energy.cities_few_decreases, ["houses", "house_power"]),
]


@pytest.mark.parametrize("query,tables", INVARIANCE, ids=[q.__name__ for q, _ in INVARIANCE])
def test_results_do_not_depend_on_partitioning(spark, data_root, query, tables):
    from tessera.sources.tables import load

    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables")
    inputs = [load(spark, data_dir, t) for t in tables]
    one = rows_of(query(*[df.coalesce(1) for df in inputs]))
    many = rows_of(query(*[df.repartition(13) for df in inputs]))
    assert as_bag(one) == as_bag(many)
