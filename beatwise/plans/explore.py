"""Further analyses of the kept incident rows and the summaries.

Street shares and labels, bands, frequent streets, breakdowns, rankings,
quartiles, moving averages, comparisons with a mean, recent rows, paging,
search, the city-by-category grid, force coverage and the city scorecard.
Every aggregation runs partial/final before its shuffle; windows run only
over aggregated rows (one per city and month, or per city and street).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import month_start, weekday_sunday_zero
from beatwise.functions.numeric import exact_percent
from beatwise.functions.text import capitalise_words, collapse_spaces
from beatwise.functions.validation import is_year_month
from beatwise.operators.patterns import (
    conditional_counts, count_label, dominant_by, keep_frequent_groups, ordered_join, period_change,
    running_total, top_n_per_group,
)
from beatwise.plans import marts, reports
from beatwise.plans.ingest import load_kept_incidents
from beatwise.session import checkpoint_dir
from beatwise.sources.tables import read_forces, read_incidents


# --- DataFrame functions -----------------------------------------------------------

def street_share_of_city_report(kept: DataFrame) -> DataFrame:
    counts = kept.groupBy("city", "street_name").agg(F.count(F.lit(1)).alias("incident_count"))
    city_rows = F.sum("incident_count").over(Window.partitionBy("city"))
    return counts.withColumn("pct_of_city", exact_percent(F.col("incident_count"), city_rows))


def street_concentration_label_report(kept: DataFrame, min_total: int = 50,
                                      concentrated_above: int = 70, diversified_below: int = 40) -> DataFrame:
    """Streets with at least ``min_total`` rows labelled by their dominant category's exact share."""
    rows = kept.filter(F.col("city").isNotNull() & F.col("street_name").isNotNull() & F.col("category").isNotNull())
    per_category = rows.groupBy("city", "street_name", "category").agg(F.count(F.lit(1)).alias("n"))
    streets = (per_category.groupBy("city", "street_name")
               .agg(F.sum("n").cast("long").alias("total"),
                    F.count("category").cast("long").alias("categories"),
                    dominant_by(F.col("n"), F.col("category")).alias("_top"))
               .filter(F.col("total") >= min_total))
    top = F.col("_top.value")
    label = (F.when(top * 100 > F.col("total") * concentrated_above, F.lit("concentrated"))
              .when(top * 100 < F.col("total") * diversified_below, F.lit("diversified"))
              .otherwise(F.lit("mixed")))
    return streets.select("city", "street_name", "total", "categories",
                          F.col("_top.label").alias("dominant_category"),
                          exact_percent(top, F.col("total")).alias("dominant_pct"),
                          label.alias("label"))


def city_month_unsolved_bands_report(monthly: DataFrame) -> DataFrame:
    """Unsolved rate per city and month (unrounded) and its band; thresholds compare exactly."""
    unsolved, total = F.col("unsolved"), F.col("total_crimes")
    rate = F.try_divide(unsolved.cast("double") * 100, total.cast("double"))
    # Compare 100 * unsolved with threshold * total in integers so exactly 40% is 'medium'.
    exact_band = (F.when((total != 0) & (unsolved * 100 > total * 40), F.lit("high"))
                   .when((total != 0) & (unsolved * 100 > total * 25), F.lit("medium"))
                   .otherwise(F.lit("low")))
    return monthly.select("city", "month", rate.alias("unsolved_rate"), exact_band.alias("band"))


def incidents_on_frequent_streets_report(kept: DataFrame, more_than: int = 100) -> DataFrame:
    """Rows on streets with more than ``more_than`` of them; stored once, since both the count and the result read them."""
    checkpoint_dir(kept.sparkSession)
    rows = kept.select("crime_id", "fetch_month", "city", "street_name", "category", "loaded_at").checkpoint()
    return keep_frequent_groups(rows, "street_name", more_than).select(*rows.columns)


def city_category_breakdown_report(kept: DataFrame) -> DataFrame:
    per_category = kept.groupBy("city", "category").agg(F.count(F.lit(1)).alias("n"))
    label = count_label(F.col("category"), F.col("n"))
    out = per_category.groupBy("city").agg(
        F.count("category").cast("long").alias("category_count"),
        F.sum("n").cast("long").alias("total"),
        ordered_join(label, [-F.col("n"), F.col("category")]).alias("breakdown"))
    return out.withColumn("breakdown", F.when(F.col("category_count") > 0, F.col("breakdown")))


def city_category_dense_rank_report(by_city: DataFrame) -> DataFrame:
    totals = reports.city_category_totals(by_city)
    w = Window.partitionBy("city").orderBy(F.col("category_total").desc())
    return totals.withColumn("category_rank", F.dense_rank().over(w).cast("long"))


def street_volume_quartiles_report(kept: DataFrame, buckets: int = 4) -> DataFrame:
    counts = (kept.filter(F.col("street_name").isNotNull())
              .groupBy("city", "street_name").agg(F.count(F.lit(1)).alias("incident_count")))
    w = Window.partitionBy("city").orderBy(F.col("incident_count").desc(), F.col("street_name").asc())
    return counts.withColumn("quartile", F.ntile(buckets).over(w).cast("long"))


def city_first_last_month_report(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("city").agg(
        F.min("month").alias("first_month"),
        F.min_by("total_crimes", "month").alias("first_total"),
        F.max("month").alias("last_month"),
        F.max_by("total_crimes", "month").alias("last_total"))


def running_total_by_peers_report(by_city: DataFrame) -> DataFrame:
    return (running_total(by_city, "crime_count", "crime_count", "city", "running_total", peers=True)
            .select("city", "category", "month", "crime_count", "running_total"))


def city_moving_average_report(monthly: DataFrame, n: int = 3) -> DataFrame:
    w = Window.partitionBy("city").orderBy("month").rowsBetween(1 - n, 0)
    return monthly.select("city", "month", "total_crimes",
                          F.avg("total_crimes").over(w).alias("moving_avg"))


def city_total_vs_mean_report(kept: DataFrame) -> DataFrame:
    totals = kept.groupBy("city").agg(F.count(F.lit(1)).alias("total"))
    mean = F.avg("total").over(Window.partitionBy())
    return totals.withColumn("diff_from_mean", F.col("total") - mean)


def groups_above_city_mean_report(by_city: DataFrame) -> DataFrame:
    with_mean = by_city.withColumn("city_mean", F.avg("crime_count").over(Window.partitionBy("city")))
    return (with_mean.filter(F.col("city").isNotNull() & (F.col("crime_count") > F.col("city_mean")))
            .select("city", "category", "month", "crime_count", "city_mean"))


def recent_rows(df: DataFrame, ts: str, as_of: datetime.date, days: int) -> DataFrame:
    """Rows at or after midnight ``days`` before ``as_of``; no upper bound."""
    start = datetime.datetime.combine(as_of - datetime.timedelta(days=days), datetime.time())
    return df.filter(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))


def monthly_load_totals_report(raw: DataFrame) -> DataFrame:
    return (raw.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("rows_loaded")))


def nth_highest_street_total_report(kept: DataFrame, n: int = 3) -> DataFrame:
    totals = kept.groupBy("city", "street_name").agg(F.count(F.lit(1)).alias("street_total"))
    return (totals.select("street_total").distinct()
            .orderBy(F.col("street_total").desc()).offset(n - 1).limit(1))


def top_category_by_mean_report(by_city: DataFrame) -> DataFrame:
    means = (by_city.filter(F.col("category").isNotNull())
             .groupBy("category").agg(F.avg("crime_count").alias("mean_count")))
    return means.orderBy(F.col("mean_count").desc(), F.col("category").asc()).limit(1)


def forces_by_city(forces: DataFrame) -> DataFrame:
    """One force per non-null city (the smallest force_code if several share a city)."""
    return top_n_per_group(forces.filter(F.col("city").isNotNull()), "city", [F.col("force_code").asc()], 1)


def denormalise_incidents_report(kept: DataFrame, forces: DataFrame) -> DataFrame:
    """Each kept row with its city's force. The force list is a small dimension;
    Spark's size-checked broadcast threshold decides whether to broadcast it."""
    dim = forces_by_city(forces).select("city", "force_code", "force_name", "region_name", "population")
    return kept.join(dim, on="city", how="left").select(*kept.columns, "force_code", "force_name",
                                                         "region_name", "population")


def city_monthly_change_report(monthly: DataFrame) -> DataFrame:
    changed = period_change(monthly, "month", "total_crimes", "city", "prev_total", "abs_change", "pct_change")
    return changed.select("city", "month", "total_crimes", "prev_total", "abs_change", "pct_change")


def search_streets_report(kept: DataFrame, word: str = "station") -> DataFrame:
    hit = F.lower(F.col("street_name")).contains(word.lower())
    return (kept.filter(hit).groupBy("street_name")
            .agg(F.count(F.lit(1)).alias("incident_count")))


PAGE_ORDER = ["crime_id", "fetch_month", "city", "category", "street_name", "outcome_status", "month",
              "location_type", "latitude", "longitude", "context"]


def paginate_report(kept: DataFrame, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of the newest-first list. Sort plus offset/limit plans as a
    per-partition top-k of ``page * page_size`` rows, never a global sort."""
    order = [F.col("loaded_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in PAGE_ORDER]
    skip = (page - 1) * page_size
    rows = kept.orderBy(*order).offset(skip).limit(page_size)
    numbered = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + skip).cast("long"))
    return numbered.select("position", "crime_id", "fetch_month", "city", "category", "street_name", "loaded_at")


def force_coverage_report(kept: DataFrame, forces: DataFrame) -> DataFrame:
    counts = kept.groupBy("city").agg(F.count(F.lit(1)).alias("incident_count"))
    f = forces.select(F.col("city").alias("force_city"), "force_code")
    joined = counts.join(f, counts["city"] == f["force_city"], "full_outer")
    return joined.select(F.coalesce(F.col("city"), F.col("force_city")).alias("city"), "force_code",
                         F.coalesce(F.col("incident_count"), F.lit(0)).cast("long").alias("incident_count"))


def city_category_grid_report(kept: DataFrame) -> DataFrame:
    """Every (city, category) pair of the distinct cities and non-null categories, 0 where absent.

    The distinct categories are gathered into one array (bounded by the
    number of categories, not by the rows) as a scalar subquery that Spark
    evaluates once; each distinct city's row explodes it. No join of the two
    dimensions is planned, and the counts per pair come from one partial/final
    aggregation that every other step reads.
    """
    pairs = kept.groupBy("city", "category").agg(F.count(F.lit(1)).alias("incident_count"))
    all_categories = (pairs.filter(F.col("category").isNotNull())
                      .agg(F.array_sort(F.collect_set("category"))).scalar())
    cities = pairs.select(F.col("city").alias("grid_city")).distinct()
    grid = cities.select("grid_city", F.explode(all_categories).alias("grid_category"))
    matched = grid.join(pairs, on=[grid["grid_city"].eqNullSafe(pairs["city"]),
                                   grid["grid_category"] == pairs["category"]], how="left")
    return matched.select(F.col("grid_city").alias("city"), F.col("grid_category").alias("category"),
                          F.coalesce(F.col("incident_count"), F.lit(0)).cast("long").alias("incident_count"))


def normalise_street_names_report(raw: DataFrame) -> DataFrame:
    counts = (raw.filter(F.col("street_name").isNotNull())
              .groupBy("street_name").agg(F.count(F.lit(1)).alias("incident_rows")))
    return counts.select(F.col("street_name").alias("street_name_raw"),
                         capitalise_words(collapse_spaces(F.col("street_name"))).alias("street_name_clean"),
                         "incident_rows")


PREFIX = "On or near "


def street_name_parts_report(raw: DataFrame) -> DataFrame:
    names = raw.filter(F.col("street_name").isNotNull()).select("street_name").distinct()
    street = F.col("street_name")
    pos = F.instr(street, PREFIX)
    place = F.when(pos > 0, street.substr(pos + len(PREFIX), F.length(street) + 1)).otherwise(street)
    return (names.select("street_name", pos.cast("long").alias("prefix_position"), place.alias("place"))
            .withColumn("first_word", F.substring_index(F.col("place"), " ", 1)))


def fetch_run_timing_report(raw: DataFrame) -> DataFrame:
    runs = (raw.filter(is_year_month(F.col("fetch_month")))
            .groupBy("city", "fetch_month")
            .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")))
    first_day = F.to_date("first_loaded_at")
    month_end = F.add_months(month_start(F.col("fetch_month")), 1)
    return runs.select("city", "fetch_month", "first_loaded_at", "last_loaded_at",
                       weekday_sunday_zero(first_day).alias("first_load_weekday"),
                       F.datediff(first_day, month_end).cast("long").alias("days_after_month_end"))


def city_scorecard_report(kept: DataFrame) -> DataFrame:
    """One row per city joining the share, rank, violent share, dominant category and top street.

    Every input is one row per city, so the null-safe joins are between tiny tables.
    The kept rows are read once, for a stored count per street, category and month.
    """
    checkpoint_dir(kept.sparkSession)
    streets = marts.street_category_month(kept).checkpoint()
    by_city = marts.city_category_month_from_streets(streets)
    hot = marts.hotspots_from_streets(streets)
    share = reports.city_share_report(by_city)
    rank = reports.city_unsolved_rank_report(by_city).select("city", "unsolved_rate", "rank_worst_resolution")
    violent = reports.city_violent_share_report(by_city).select("city", "violent_pct", "flag")
    dominant = reports.city_dominant_category_report(by_city).select(
        "city", F.col("category").alias("dominant_category"))
    top = (reports.city_top_streets_report(hot).filter(F.col("street_rank") == 1)
           .select("city", F.col("street_name").alias("top_street")))
    out = share
    for part in (rank, violent, dominant, top):
        renamed = part.withColumnRenamed("city", "_city")
        out = out.join(renamed, out["city"].eqNullSafe(renamed["_city"]), "left").drop("_city")
    return out.select("city", "total_crimes", "pct_of_total", "unsolved_rate", "rank_worst_resolution",
                      "violent_pct", "flag", "dominant_category", "top_street")


def street_hotspot_growth_report(kept: DataFrame, rises: int = 3) -> DataFrame:
    """Streets whose incident count rose in each of their city's last ``rises`` months.

    The window is the city's own last ``rises + 1`` calendar months ending at
    the latest month the city has incidents in; a month with no incident on
    the street counts zero, so a street new in the window can qualify. Rows
    without a street name are not a street and are left out.

    Plan: one partial/final count per (city, street, month); the city's last
    month is a one-row-per-city aggregate of those counts joined back on city
    (bounded by the number of cities, so Spark's size-checked broadcast takes
    it); then one more partial/final aggregation per (city, street) spreads
    the window's months into columns. No window function and no driver round
    trip, and a street holding a large share of rows is reduced in every task
    before its shuffle.
    """
    named = kept.filter(F.col("street_name").isNotNull())
    per_month = (named.groupBy("city", "street_name", "month")
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_day", month_start(F.col("month"))))
    city_last = per_month.groupBy("city").agg(F.max("_day").alias("_last"))
    back = F.months_between(F.col("_last"), F.col("_day")).cast("int")
    recent = (per_month.join(city_last, "city").withColumn("_back", back)
              .filter(F.col("_back").between(0, rises)))
    oldest_first = list(range(rises, -1, -1))
    counts = recent.groupBy("city", "street_name").agg(
        F.max("_last").alias("_last"),
        *[F.coalesce(F.sum(F.when(F.col("_back") == k, F.col("_n"))), F.lit(0)).cast("long").alias(f"_c{k}")
          for k in oldest_first])
    rising = F.lit(True)
    for k in range(rises, 0, -1):
        rising = rising & (F.col(f"_c{k - 1}") > F.col(f"_c{k}"))
    return (counts.filter(rising)
            .select("city", "street_name",
                    F.date_format("_last", "yyyy-MM").alias("last_month"),
                    F.concat_ws(", ", *[F.col(f"_c{k}").cast("string") for k in oldest_first])
                    .alias("monthly_counts"),
                    F.col(f"_c{rises}").alias("first_count"),
                    F.col("_c0").alias("last_count"),
                    (F.col("_c0") - F.col(f"_c{rises}")).alias("rise")))


def category_outcome_mix_report(kept: DataFrame) -> DataFrame:
    """Per category, each outcome status's count and share; the shares of a category sum to 100.

    A missing outcome is its own status (null). The share is the unrounded
    percentage, so the parts add up exactly (to floating-point precision)
    rather than drifting through rounding. The window over a category runs
    on the (category, status) counts only: one row per pair, never raw rows.
    """
    counts = kept.groupBy("category", "outcome_status").agg(F.count(F.lit(1)).alias("incident_count"))
    category_total = F.sum("incident_count").over(Window.partitionBy("category"))
    return counts.select(
        "category", "outcome_status", "incident_count",
        category_total.cast("long").alias("category_total"),
        (F.col("incident_count") * F.lit(100.0) / category_total).alias("share_pct"))


def region_resolution_report(kept: DataFrame, forces: DataFrame) -> DataFrame:
    """Per force region: cities, forces, incidents, unsolved count and rate, and
    incidents per 1000 residents.

    Incidents are first reduced to one row per city, so only that small table
    meets the force table (one force per city, as :func:`forces_by_city`
    picks it). Cities with no force fall in a null region, so the regions'
    totals add up to all kept incidents. The per-1000 figure uses only cities
    whose force states a population; it is null when none does.
    """
    per_city = kept.groupBy("city").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(marts.default_unsolved()).alias("unsolved"))
    dim = forces_by_city(forces).select("city", "force_code", "region_name", "population")
    joined = per_city.join(dim, on="city", how="left")
    known = F.col("population").isNotNull()
    regions = joined.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count("force_code").alias("forces"),
        F.sum("incidents").cast("long").alias("incidents"),
        F.sum("unsolved").cast("long").alias("unsolved"),
        F.sum(F.when(known, F.col("incidents"))).alias("_counted"),
        F.sum("population").alias("_residents"))
    return regions.select(
        "region_name", "cities", "forces", "incidents", "unsolved",
        exact_percent(F.col("unsolved"), F.col("incidents")).alias("unsolved_rate"),
        (F.col("_counted") * F.lit(1000.0) / F.col("_residents")).alias("incidents_per_1000"))


# The location types a landed incident can carry: recorded by the local force,
# or by the British Transport Police on the rail network.
LOCAL_FORCE = "Force"
TRANSPORT_POLICE = "BTP"


def location_type_split_report(kept: DataFrame) -> DataFrame:
    """Per city and month: incidents, how many the local force and the transport
    police recorded, how many carry another or no location type, and the
    transport share.

    One partial/final aggregation with a conditional count per type; the four
    counts add up to the total, and the share is of all the month's incidents.
    """
    location = F.col("location_type")
    counts = conditional_counts(kept, ["city", "month"], "incidents", {
        "force_incidents": location == LOCAL_FORCE,
        "transport_incidents": location == TRANSPORT_POLICE,
        "other_incidents": location.isNotNull() & ~location.isin(LOCAL_FORCE, TRANSPORT_POLICE),
        "untyped_incidents": location.isNull(),
    })
    return counts.withColumn("transport_pct", exact_percent(F.col("transport_incidents"), F.col("incidents")))


def persistent_street_categories_report(kept: DataFrame, min_months: int = 4) -> DataFrame:
    """Runs of at least ``min_months`` consecutive calendar months in which a street
    had incidents of one category: standing problem locations.

    Rows without a street name or category are left out. Counts are reduced
    to one row per (city, street, category, month) first, so the window that
    numbers a group's months holds at most one row per month of data however
    many incidents the street has; a run is the months whose month number
    minus their position in the group is the same.
    """
    named = kept.filter(F.col("street_name").isNotNull() & F.col("category").isNotNull())
    monthly = (named.groupBy("city", "street_name", "category", "month")
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_day", month_start(F.col("month"))))
    month_number = F.year("_day") * 12 + F.month("_day")
    in_group = Window.partitionBy("city", "street_name", "category").orderBy("_day")
    runs = monthly.withColumn("_run", month_number - F.row_number().over(in_group))
    grouped = runs.groupBy("city", "street_name", "category", "_run").agg(
        F.min("month").alias("run_start"), F.max("month").alias("run_end"),
        F.count(F.lit(1)).alias("run_months"), F.sum("_n").cast("long").alias("run_incidents"))
    return grouped.filter(F.col("run_months") >= min_months).drop("_run")


def city_unsolved_adjusted_report(summary: DataFrame) -> DataFrame:
    """Each city's unsolved incidents against those that its mix of categories leads one to expect.

    ``summary`` is the city, category and month summary. Expected are a
    category's incidents times its unsolved share over all cities; a null
    category is one of its own.
    """
    sums = summary.groupBy("city", "category").agg(F.sum("crime_count").alias("crimes"), F.sum("unsolved_count").alias("unsolved"))
    everywhere = Window.partitionBy("category")
    expected = F.col("crimes") * (F.sum("unsolved").over(everywhere) / F.sum("crimes").over(everywhere))
    cities = sums.withColumn("expected", expected).groupBy("city").agg(
        F.sum("crimes").alias("total_crimes"), F.sum("unsolved").alias("unsolved"), F.sum("expected").alias("expected_unsolved"))
    return cities.withColumn("adjusted_ratio", F.when(F.col("expected_unsolved") > 0, F.col("unsolved") / F.col("expected_unsolved")))


# --- (spark, data_dir) entry points --------------------------------------------------

def city_unsolved_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities' unsolved incidents compared with their mix of categories."""
    return city_unsolved_adjusted_report(marts.city_category_month(load_kept_incidents(spark, data_dir)))


def _kept(spark, data_dir):
    return load_kept_incidents(spark, data_dir)


def _by_city(spark, data_dir):
    return marts.city_category_month(_kept(spark, data_dir))


def _monthly(spark, data_dir):
    return marts.monthly_trend(_kept(spark, data_dir))


def street_share_of_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each street's share of its city's incidents."""
    return street_share_of_city_report(_kept(spark, data_dir))


def street_concentration_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets of 50+ incidents labelled concentrated, mixed or diversified."""
    return street_concentration_label_report(_kept(spark, data_dir))


def city_month_unsolved_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city and month banded high, medium or low by unsolved rate."""
    return city_month_unsolved_bands_report(_monthly(spark, data_dir))


def incidents_on_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows on streets with more than 100 incidents."""
    return incidents_on_frequent_streets_report(_kept(spark, data_dir))


def city_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the number of categories and an ordered 'category (count)' list."""
    return city_category_breakdown_report(_kept(spark, data_dir))


def city_category_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked within each city by count, ties sharing a rank without gaps."""
    return city_category_dense_rank_report(_by_city(spark, data_dir))


def street_volume_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's streets split into four near-equal buckets by incident count."""
    return street_volume_quartiles_report(_kept(spark, data_dir))


def city_first_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's totals in its own first and last month."""
    return city_first_last_month_report(_monthly(spark, data_dir))


def running_total_by_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative count per city by group size, equal sizes sharing one total."""
    return running_total_by_peers_report(_by_city(spark, data_dir))


def city_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month moving average of each city's monthly totals."""
    return city_moving_average_report(_monthly(spark, data_dir))


def city_total_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's total against the mean of all city totals."""
    return city_total_vs_mean_report(_kept(spark, data_dir))


def groups_above_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, category and month groups above their city's mean group count."""
    return groups_above_city_mean_report(_by_city(spark, data_dir))


def recent_incidents(spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2024, 11, 30),
                     days: int = 30) -> DataFrame:
    """Kept incidents loaded in the thirty days before 2024-11-30 (and later)."""
    return recent_rows(_kept(spark, data_dir), "loaded_at", as_of, days)


def monthly_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed incident rows per calendar month of loading."""
    return monthly_load_totals_report(read_incidents(spark, data_dir))


def nth_highest_street_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third-highest distinct street incident total."""
    return nth_highest_street_total_report(_kept(spark, data_dir))


def top_category_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category with the highest mean count per city and month group."""
    return top_category_by_mean_report(_by_city(spark, data_dir))


def denormalise_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept incident joined to the force covering its city."""
    return denormalise_incidents_report(_kept(spark, data_dir), read_forces(spark, data_dir))


def city_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's change from its previous month, as a count and a percentage."""
    return city_monthly_change_report(_monthly(spark, data_dir))


def search_streets(spark: SparkSession, data_dir: str, word: str = "station") -> DataFrame:
    """Streets whose name contains a word in any letter case, with counts."""
    return search_streets_report(_kept(spark, data_dir), word)


def paginate_incidents(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """Page three (rows 101-150) of the newest-first incident list."""
    return paginate_report(_kept(spark, data_dir), page, page_size)


def force_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident cities matched to forces both ways."""
    return force_coverage_report(_kept(spark, data_dir), read_forces(spark, data_dir))


def city_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete city by category grid of counts, zero where a pair never occurs."""
    return city_category_grid_report(_kept(spark, data_dir))


def normalise_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw street name with its trimmed, single-spaced, word-capitalised form."""
    return normalise_street_names_report(read_incidents(spark, data_dir))


def street_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street names split into the prefix position, the place and its first word."""
    return street_name_parts_report(read_incidents(spark, data_dir))


def fetch_run_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each city's monthly fetch landed, its weekday and delay after month end."""
    return fetch_run_timing_report(read_incidents(spark, data_dir))


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city combining the headline reports."""
    return city_scorecard_report(_kept(spark, data_dir))


def street_hotspot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets rising in each of their city's last three months: early hotspot warnings."""
    return street_hotspot_growth_report(_kept(spark, data_dir))


def category_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each outcome status within each incident category."""
    return category_outcome_mix_report(_kept(spark, data_dir))


def region_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, unsolved rate and incidents per 1000 residents per force region."""
    return region_resolution_report(_kept(spark, data_dir), read_forces(spark, data_dir))


def location_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local force and transport police shares of each city's monthly incidents."""
    return location_type_split_report(_kept(spark, data_dir))


def persistent_street_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and category pairs with incidents in four or more consecutive months."""
    return persistent_street_categories_report(_kept(spark, data_dir))


# --- DuckDB statements of the same analyses -----------------------------------------

_K = marts.KEPT_INCIDENTS_CTE
_pct = marts.percent_sql

STREET_SHARE_OF_CITY_SQL = _K + f""",
c AS (SELECT city, street_name, CAST(count(*) AS BIGINT) AS incident_count FROM kept GROUP BY city, street_name)
SELECT city, street_name, incident_count,
       {_pct('incident_count', 'sum(incident_count) OVER (PARTITION BY city)')} AS pct_of_city
FROM c"""

STREET_CONCENTRATION_LABEL_SQL = _K + f""",
r AS (SELECT city, street_name, category, count(*) AS n FROM kept
      WHERE city IS NOT NULL AND street_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
s AS (SELECT city, street_name, CAST(sum(n) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS categories,
             arg_min(category, (-n, category)) AS dominant_category, max(n) AS top
      FROM r GROUP BY city, street_name HAVING sum(n) >= 50)
SELECT city, street_name, total, categories, dominant_category, {_pct('top', 'total')} AS dominant_pct,
       CASE WHEN top * 100 > total * 70 THEN 'concentrated' WHEN top * 100 < total * 40 THEN 'diversified'
            ELSE 'mixed' END AS label
FROM s"""

CITY_MONTH_UNSOLVED_BANDS_SQL = marts.MONTHLY_TREND_CTE + """
SELECT city, month, CASE WHEN total_crimes <> 0 THEN CAST(unsolved AS DOUBLE) * 100 / total_crimes END AS unsolved_rate,
       CASE WHEN total_crimes <> 0 AND unsolved * 100 > total_crimes * 40 THEN 'high'
            WHEN total_crimes <> 0 AND unsolved * 100 > total_crimes * 25 THEN 'medium' ELSE 'low' END AS band
FROM monthly"""

INCIDENTS_ON_FREQUENT_STREETS_SQL = _K + """
SELECT crime_id, fetch_month, city, street_name, category, loaded_at FROM kept
WHERE street_name IN (SELECT street_name FROM kept WHERE street_name IS NOT NULL GROUP BY street_name HAVING count(*) > 100)"""

CITY_CATEGORY_BREAKDOWN_SQL = _K + """,
c AS (SELECT city, category, count(*) AS n FROM kept GROUP BY city, category)
SELECT city, CAST(count(category) AS BIGINT) AS category_count, CAST(sum(n) AS BIGINT) AS total,
       string_agg(category || ' (' || n || ')', ', ' ORDER BY n DESC, category) AS breakdown
FROM c GROUP BY city"""

CITY_CATEGORY_DENSE_RANK_SQL = marts.CITY_CATEGORY_MONTH_CTE + """,
t AS (SELECT city, category, CAST(sum(crime_count) AS BIGINT) AS category_total FROM by_city GROUP BY city, category)
SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY category_total DESC) AS BIGINT) AS category_rank FROM t"""

STREET_VOLUME_QUARTILES_SQL = _K + """,
c AS (SELECT city, street_name, CAST(count(*) AS BIGINT) AS incident_count FROM kept
      WHERE street_name IS NOT NULL GROUP BY city, street_name)
SELECT *, CAST(ntile(4) OVER (PARTITION BY city ORDER BY incident_count DESC, street_name) AS BIGINT) AS quartile FROM c"""

CITY_FIRST_LAST_MONTH_SQL = marts.MONTHLY_TREND_CTE + """
SELECT city, min(month) AS first_month, arg_min(total_crimes, month) AS first_total,
       max(month) AS last_month, arg_max(total_crimes, month) AS last_total
FROM monthly GROUP BY city"""

RUNNING_TOTAL_BY_PEERS_SQL = marts.CITY_CATEGORY_MONTH_CTE + """
SELECT city, category, month, crime_count,
       CAST(sum(crime_count) OVER (PARTITION BY city ORDER BY crime_count
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM by_city"""

CITY_MOVING_AVERAGE_SQL = marts.MONTHLY_TREND_CTE + """
SELECT city, month, total_crimes,
       avg(total_crimes) OVER (PARTITION BY city ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM monthly"""

CITY_TOTAL_VS_MEAN_SQL = _K + """,
t AS (SELECT city, CAST(count(*) AS BIGINT) AS total FROM kept GROUP BY city)
SELECT city, total, total - avg(total) OVER () AS diff_from_mean FROM t"""

GROUPS_ABOVE_CITY_MEAN_SQL = marts.CITY_CATEGORY_MONTH_CTE + """,
m AS (SELECT *, avg(crime_count) OVER (PARTITION BY city) AS city_mean FROM by_city)
SELECT city, category, month, crime_count, city_mean FROM m WHERE city IS NOT NULL AND crime_count > city_mean"""

RECENT_INCIDENTS_SQL = _K + "\nSELECT * FROM kept WHERE loaded_at >= TIMESTAMP '2024-10-31 00:00:00'"

MONTHLY_LOAD_TOTALS_SQL = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS rows_loaded
FROM incidents GROUP BY 1"""

NTH_HIGHEST_STREET_TOTAL_SQL = _K + """,
t AS (SELECT DISTINCT CAST(count(*) AS BIGINT) AS street_total FROM kept GROUP BY city, street_name)
SELECT street_total FROM t ORDER BY street_total DESC LIMIT 1 OFFSET 2"""

TOP_CATEGORY_BY_MEAN_SQL = marts.CITY_CATEGORY_MONTH_CTE + """
SELECT category, avg(crime_count) AS mean_count FROM by_city WHERE category IS NOT NULL
GROUP BY category ORDER BY mean_count DESC, category LIMIT 1"""

DENORMALISE_INCIDENTS_SQL = _K + """,
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY force_code) AS rn
                     FROM forces WHERE city IS NOT NULL) WHERE rn = 1)
SELECT kept.*, f.force_code, f.force_name, f.region_name, f.population
FROM kept LEFT JOIN f ON kept.city = f.city"""

CITY_MONTHLY_CHANGE_SQL = marts.MONTHLY_TREND_CTE + f""",
l AS (SELECT city, month, total_crimes, lag(total_crimes) OVER (PARTITION BY city ORDER BY month) AS prev_total FROM monthly)
SELECT city, month, total_crimes, prev_total, total_crimes - prev_total AS abs_change,
       {_pct('(total_crimes - prev_total)', 'prev_total')} AS pct_change
FROM l"""

SEARCH_STREETS_SQL = _K + """
SELECT street_name, CAST(count(*) AS BIGINT) AS incident_count FROM kept
WHERE contains(lower(street_name), 'station') GROUP BY street_name"""

PAGINATE_INCIDENTS_SQL = _K + """,
o AS (SELECT *, row_number() OVER (ORDER BY loaded_at DESC NULLS LAST, crime_id ASC NULLS LAST,
        fetch_month ASC NULLS LAST, city ASC NULLS LAST, category ASC NULLS LAST, street_name ASC NULLS LAST,
        outcome_status ASC NULLS LAST, month ASC NULLS LAST, location_type ASC NULLS LAST,
        latitude ASC NULLS LAST, longitude ASC NULLS LAST, context ASC NULLS LAST) AS position FROM kept)
SELECT CAST(position AS BIGINT) AS position, crime_id, fetch_month, city, category, street_name, loaded_at
FROM o WHERE position BETWEEN 101 AND 150"""

FORCE_COVERAGE_SQL = _K + """,
c AS (SELECT city, count(*) AS n FROM kept GROUP BY city)
SELECT coalesce(c.city, f.city) AS city, f.force_code, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM c FULL OUTER JOIN forces f ON c.city = f.city"""

CITY_CATEGORY_GRID_SQL = _K + """,
ci AS (SELECT DISTINCT city FROM kept),
ca AS (SELECT DISTINCT category FROM kept WHERE category IS NOT NULL),
p AS (SELECT city, category, count(*) AS n FROM kept GROUP BY city, category)
SELECT ci.city, ca.category, CAST(coalesce(p.n, 0) AS BIGINT) AS incident_count
FROM ci CROSS JOIN ca LEFT JOIN p ON ci.city IS NOT DISTINCT FROM p.city AND ca.category = p.category"""

STREET_NAME_PARTS_SQL = """
WITH n AS (SELECT DISTINCT street_name FROM incidents WHERE street_name IS NOT NULL),
p AS (SELECT street_name, CAST(position('On or near ' IN street_name) AS BIGINT) AS prefix_position FROM n),
q AS (SELECT *, CASE WHEN prefix_position > 0 THEN substring(street_name, prefix_position + 11) ELSE street_name END AS place FROM p)
SELECT street_name, prefix_position, place, split_part(place, ' ', 1) AS first_word FROM q"""

FETCH_RUN_TIMING_SQL = """
WITH r AS (SELECT city, fetch_month, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
           FROM incidents WHERE coalesce(regexp_full_match(fetch_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
           GROUP BY city, fetch_month)
SELECT city, fetch_month, first_loaded_at, last_loaded_at,
       CAST(dayofweek(CAST(first_loaded_at AS DATE)) AS BIGINT) AS first_load_weekday,
       CAST(date_diff('day', CAST(CAST(fetch_month || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE),
                      CAST(first_loaded_at AS DATE)) AS BIGINT) AS days_after_month_end
FROM r"""

STREET_HOTSPOT_GROWTH_SQL = _K + """,
pm AS (SELECT city, street_name, CAST(month || '-01' AS DATE) AS day, count(*) AS n
       FROM kept WHERE street_name IS NOT NULL GROUP BY city, street_name, month),
l AS (SELECT city, max(day) AS last_day FROM pm GROUP BY city),
r AS (SELECT pm.city, street_name, n, last_day, date_diff('month', day, last_day) AS back
      FROM pm JOIN l ON pm.city = l.city),
c AS (SELECT city, street_name, max(last_day) AS last_day,
             CAST(coalesce(sum(n) FILTER (WHERE back = 3), 0) AS BIGINT) AS c3,
             CAST(coalesce(sum(n) FILTER (WHERE back = 2), 0) AS BIGINT) AS c2,
             CAST(coalesce(sum(n) FILTER (WHERE back = 1), 0) AS BIGINT) AS c1,
             CAST(coalesce(sum(n) FILTER (WHERE back = 0), 0) AS BIGINT) AS c0
      FROM r WHERE back BETWEEN 0 AND 3 GROUP BY city, street_name)
SELECT city, street_name, strftime(last_day, '%Y-%m') AS last_month,
       concat_ws(', ', c3, c2, c1, c0) AS monthly_counts,
       c3 AS first_count, c0 AS last_count, c0 - c3 AS rise
FROM c WHERE c3 < c2 AND c2 < c1 AND c1 < c0"""

CATEGORY_OUTCOME_MIX_SQL = _K + """,
c AS (SELECT category, outcome_status, CAST(count(*) AS BIGINT) AS incident_count
      FROM kept GROUP BY category, outcome_status)
SELECT category, outcome_status, incident_count,
       CAST(sum(incident_count) OVER (PARTITION BY category) AS BIGINT) AS category_total,
       CAST(incident_count AS DOUBLE) * 100 / sum(incident_count) OVER (PARTITION BY category) AS share_pct
FROM c"""

REGION_RESOLUTION_SQL = _K + f""",
pc AS (SELECT city, count(*) AS incidents,
              count(*) FILTER (WHERE outcome_status IS NULL OR outcome_status = 'Under investigation') AS unsolved
       FROM kept GROUP BY city),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY force_code) AS rn
                     FROM forces WHERE city IS NOT NULL) WHERE rn = 1),
j AS (SELECT pc.*, f.force_code, f.region_name, f.population FROM pc LEFT JOIN f ON pc.city = f.city),
r AS (SELECT region_name, CAST(count(*) AS BIGINT) AS cities, CAST(count(force_code) AS BIGINT) AS forces,
             CAST(sum(incidents) AS BIGINT) AS incidents, CAST(sum(unsolved) AS BIGINT) AS unsolved,
             sum(incidents) FILTER (WHERE population IS NOT NULL) AS counted, sum(population) AS residents
      FROM j GROUP BY region_name)
SELECT region_name, cities, forces, incidents, unsolved, {_pct('unsolved', 'incidents')} AS unsolved_rate,
       CAST(counted AS DOUBLE) * 1000 / residents AS incidents_per_1000
FROM r"""

LOCATION_TYPE_SPLIT_SQL = _K + f""",
c AS (SELECT city, month, CAST(count(*) AS BIGINT) AS incidents,
             CAST(count(*) FILTER (WHERE location_type = 'Force') AS BIGINT) AS force_incidents,
             CAST(count(*) FILTER (WHERE location_type = 'BTP') AS BIGINT) AS transport_incidents,
             CAST(count(*) FILTER (WHERE location_type NOT IN ('Force', 'BTP')) AS BIGINT) AS other_incidents,
             CAST(count(*) FILTER (WHERE location_type IS NULL) AS BIGINT) AS untyped_incidents
      FROM kept GROUP BY city, month)
SELECT *, {_pct('transport_incidents', 'incidents')} AS transport_pct FROM c"""

PERSISTENT_STREET_CATEGORIES_SQL = _K + """,
m AS (SELECT city, street_name, category, month, count(*) AS n,
             CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS mn
      FROM kept WHERE street_name IS NOT NULL AND category IS NOT NULL
      GROUP BY city, street_name, category, month),
r AS (SELECT *, mn - row_number() OVER (PARTITION BY city, street_name, category ORDER BY mn) AS grp FROM m)
SELECT city, street_name, category, min(month) AS run_start, max(month) AS run_end,
       CAST(count(*) AS BIGINT) AS run_months, CAST(sum(n) AS BIGINT) AS run_incidents
FROM r GROUP BY city, street_name, category, grp HAVING count(*) >= 4"""

CITY_UNSOLVED_ADJUSTED_SQL = f"""
WITH summary AS ({marts.BUILD_CITY_CATEGORY_MONTH_SQL}),
sums AS (SELECT city, category, sum(crime_count) AS crimes, sum(unsolved_count) AS unsolved FROM summary GROUP BY city, category),
expected AS (SELECT *, crimes * (sum(unsolved) OVER c / sum(crimes) OVER c) AS expected FROM sums WINDOW c AS (PARTITION BY category))
SELECT city, CAST(sum(crimes) AS BIGINT) AS total_crimes, CAST(sum(unsolved) AS BIGINT) AS unsolved, sum(expected) AS expected_unsolved,
       sum(unsolved) / nullif(sum(expected), 0) AS adjusted_ratio
FROM expected GROUP BY city"""
