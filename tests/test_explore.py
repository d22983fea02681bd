"""Further incident analyses against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from beatwise.plans import explore
from tests.compare import assert_matches

CASES = [
    ("street_share_of_city", explore.street_share_of_city, explore.STREET_SHARE_OF_CITY_SQL),
    ("street_concentration_label", explore.street_concentration_label, explore.STREET_CONCENTRATION_LABEL_SQL),
    ("city_month_unsolved_bands", explore.city_month_unsolved_bands, explore.CITY_MONTH_UNSOLVED_BANDS_SQL),
    ("incidents_on_frequent_streets", explore.incidents_on_frequent_streets, explore.INCIDENTS_ON_FREQUENT_STREETS_SQL),
    ("city_category_breakdown", explore.city_category_breakdown, explore.CITY_CATEGORY_BREAKDOWN_SQL),
    ("city_category_dense_rank", explore.city_category_dense_rank, explore.CITY_CATEGORY_DENSE_RANK_SQL),
    ("street_volume_quartiles", explore.street_volume_quartiles, explore.STREET_VOLUME_QUARTILES_SQL),
    ("city_first_last_month", explore.city_first_last_month, explore.CITY_FIRST_LAST_MONTH_SQL),
    ("running_total_by_peers", explore.running_total_by_peers, explore.RUNNING_TOTAL_BY_PEERS_SQL),
    ("city_moving_average", explore.city_moving_average, explore.CITY_MOVING_AVERAGE_SQL),
    ("city_total_vs_mean", explore.city_total_vs_mean, explore.CITY_TOTAL_VS_MEAN_SQL),
    ("groups_above_city_mean", explore.groups_above_city_mean, explore.GROUPS_ABOVE_CITY_MEAN_SQL),
    ("recent_incidents", explore.recent_incidents, explore.RECENT_INCIDENTS_SQL),
    ("monthly_load_totals", explore.monthly_load_totals, explore.MONTHLY_LOAD_TOTALS_SQL),
    ("nth_highest_street_total", explore.nth_highest_street_total, explore.NTH_HIGHEST_STREET_TOTAL_SQL),
    ("top_category_by_mean", explore.top_category_by_mean, explore.TOP_CATEGORY_BY_MEAN_SQL),
    ("denormalise_incidents", explore.denormalise_incidents, explore.DENORMALISE_INCIDENTS_SQL),
    ("city_monthly_change", explore.city_monthly_change, explore.CITY_MONTHLY_CHANGE_SQL),
    ("search_streets", explore.search_streets, explore.SEARCH_STREETS_SQL),
    ("paginate_incidents", explore.paginate_incidents, explore.PAGINATE_INCIDENTS_SQL),
    ("force_coverage", explore.force_coverage, explore.FORCE_COVERAGE_SQL),
    ("city_category_grid", explore.city_category_grid, explore.CITY_CATEGORY_GRID_SQL),
    ("street_name_parts", explore.street_name_parts, explore.STREET_NAME_PARTS_SQL),
    ("fetch_run_timing", explore.fetch_run_timing, explore.FETCH_RUN_TIMING_SQL),
    ("street_hotspot_growth", explore.street_hotspot_growth, explore.STREET_HOTSPOT_GROWTH_SQL),
    ("category_outcome_mix", explore.category_outcome_mix, explore.CATEGORY_OUTCOME_MIX_SQL),
    ("region_resolution", explore.region_resolution, explore.REGION_RESOLUTION_SQL),
    ("location_type_split", explore.location_type_split, explore.LOCATION_TYPE_SPLIT_SQL),
    ("persistent_street_categories", explore.persistent_street_categories,
     explore.PERSISTENT_STREET_CATEGORIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


# Queries over the landed rows do not depend on which of two equally recent
# rows of one key the ingest keeps, so they are also checked on the odd copy.
RAW_CASES = [c for c in CASES if c[0] in ("monthly_load_totals", "street_name_parts", "fetch_run_timing")]


@pytest.mark.parametrize("name,query,sql", RAW_CASES, ids=[c[0] for c in RAW_CASES])
def test_matches_duckdb_odd(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def _brute_force_growth(rows, rises=3):
    """The growth rule by plain Python over (city, street, month) rows."""
    def index(month):
        year, mon = month.split("-")
        return int(year) * 12 + int(mon) - 1
    counts, last = {}, {}
    for city, street, month in rows:
        if street is None:
            continue
        counts[(city, street, index(month))] = counts.get((city, street, index(month)), 0) + 1
        last[city] = max(last.get(city, -1), index(month))
    out = set()
    for city, street in {(c, s) for c, s, _ in counts}:
        series = [counts.get((city, street, last[city] - k), 0) for k in range(rises, -1, -1)]
        if all(a < b for a, b in zip(series, series[1:])):
            out.add((city, street, ", ".join(map(str, series)), series[-1] - series[0]))
    return out


def test_street_hotspot_growth_matches_brute_force(spark):
    # Made-up incidents: a steady riser, a street new in the window (rising from
    # zero), a flat street, a street with a gap, a city whose data ends earlier,
    # a year boundary and rows without a street name.
    spec = [
        ("A", "High St", {"2024-07": 1, "2024-08": 2, "2024-09": 3, "2024-10": 5}),
        ("A", "New Rd", {"2024-08": 1, "2024-09": 2, "2024-10": 4}),
        ("A", "Flat Ln", {"2024-07": 2, "2024-08": 2, "2024-09": 3, "2024-10": 4}),
        ("A", "Gap Way", {"2024-07": 1, "2024-09": 2, "2024-10": 3}),
        ("A", None, {"2024-07": 1, "2024-08": 2, "2024-09": 3, "2024-10": 4}),
        ("B", "Old St", {"2023-11": 1, "2023-12": 2, "2024-01": 3, "2024-02": 4}),
        ("B", "Late Rd", {"2024-02": 1}),
        ("B", "Past Ave", {"2023-06": 1, "2023-07": 2, "2023-08": 3, "2023-09": 4}),
    ]
    rows = [(city, street, month) for city, street, months in spec for month, n in months.items()
            for _ in range(n)]
    kept = spark.createDataFrame(rows, "city string, street_name string, month string")
    got = {(r.city, r.street_name, r.monthly_counts, r.rise)
           for r in explore.street_hotspot_growth_report(kept).collect()}
    assert got == _brute_force_growth(rows)
    assert {g[1] for g in got} == {"High St", "New Rd", "Old St"}


def test_category_outcome_shares_sum_to_100_on_odd_rows(spark, odd_dir):
    mix = explore.category_outcome_mix(spark, odd_dir)
    sums = mix.groupBy("category").agg(F.sum("share_pct").alias("s"), F.sum("incident_count").alias("n"),
                                       F.max("category_total").alias("t")).collect()
    assert sums
    for row in sums:
        assert abs(row.s - 100.0) < 1e-9 and row.n == row.t


def test_region_totals_cover_every_kept_incident_on_odd_rows(spark, odd_dir):
    from beatwise.plans.ingest import load_kept_incidents
    regions = explore.region_resolution(spark, odd_dir)
    total = regions.agg(F.sum("incidents")).first()[0]
    assert total == load_kept_incidents(spark, odd_dir).count() > 0


def test_location_types_add_up_on_odd_rows(spark, odd_dir):
    split = explore.location_type_split(spark, odd_dir)
    parts = (F.col("force_incidents") + F.col("transport_incidents") + F.col("other_incidents")
             + F.col("untyped_incidents"))
    assert split.count() > 0
    assert split.filter(parts != F.col("incidents")).count() == 0


def test_persistent_runs_on_made_up_rows(spark):
    # Made-up incidents: a four-month run across a year end, a three-month run
    # (too short), a gap that splits five months into two short runs, and rows
    # without a street or category.
    spec = [
        ("A", "High St", "burglary", ["2023-11", "2023-12", "2024-01", "2024-02"]),
        ("A", "High St", "drugs", ["2024-01", "2024-02", "2024-03"]),
        ("A", "Mill Ln", "burglary", ["2024-01", "2024-02", "2024-04", "2024-05", "2024-06"]),
        ("A", None, "burglary", ["2024-01", "2024-02", "2024-03", "2024-04"]),
        ("A", "Mill Ln", None, ["2024-01", "2024-02", "2024-03", "2024-04"]),
    ]
    rows = [(c, st, cat, m) for c, st, cat, months in spec for m in months for _ in range(2)]
    kept = spark.createDataFrame(rows, "city string, street_name string, category string, month string")
    got = [tuple(r) for r in explore.persistent_street_categories_report(kept).collect()]
    assert got == [("A", "High St", "burglary", "2023-11", "2024-02", 4, 8)]


def test_clean_street_names_are_stable(spark):
    # Street names made up for the test, with white space and letters of several scripts.
    names = ["  On or near  HIGH street ", "on\u00a0or near\u3000stra\u00dfe", "\u00dfa lane", "a/b", None]
    clean = lambda rows: explore.normalise_street_names_report(spark.createDataFrame([(n,) for n in rows], "street_name string")).collect()
    first = {r["street_name_raw"]: r["street_name_clean"] for r in clean(names)}
    assert first == {names[0]: "On Or Near High Street", names[1]: "On Or Near Stra\u00dfe", names[2]: "\u00dfa Lane", "a/b": "A/B"}
    assert all(r["street_name_raw"] == r["street_name_clean"] for r in clean(first.values()))
