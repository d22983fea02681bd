"""The three summary tables most reports read.

* city, category and month: incident and unsolved counts;
* month and city: totals, distinct categories and unsolved counts;
* hotspots: the largest (city, street, category) groups.

"Unsolved" means the outcome is missing or exactly ``Under investigation``;
it is a parameter so a team can change the definition in one place.

Each is one partial/final hash aggregation over the kept rows; their
outputs are tiny (one row per group), so reports over them are cheap. When
stored together (:func:`write_summaries`) the rows are read once, into a
street, category and month grain that all three are summed from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.numeric import exact_percent_decimal
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, load_kept_incidents
from beatwise.sources.tables import stored, write_parquet

UNDER_INVESTIGATION = "Under investigation"


def default_unsolved() -> Column:
    """Outcome missing or exactly 'Under investigation'."""
    status = F.col("outcome_status")
    return status.isNull() | (status == UNDER_INVESTIGATION)


def city_category_month(kept: DataFrame, unsolved: Column | None = None) -> DataFrame:
    """One row per (city, category, month) with crime_count, unsolved_count, unsolved_pct."""
    unsolved = default_unsolved() if unsolved is None else unsolved
    grouped = kept.groupBy("city", "category", "month").agg(
        F.count(F.lit(1)).alias("crime_count"),
        F.count_if(unsolved).alias("unsolved_count"),
    )
    return grouped.select(
        "city", "category", "month", "crime_count", "unsolved_count",
        exact_percent_decimal("unsolved_count", "crime_count", 4).alias("unsolved_pct"),
    )


def monthly_trend(kept: DataFrame, unsolved: Column | None = None) -> DataFrame:
    """One row per (month, city): total_crimes, crime_types (distinct categories), unsolved."""
    unsolved = default_unsolved() if unsolved is None else unsolved
    return kept.groupBy("month", "city").agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_distinct("category").alias("crime_types"),
        F.count_if(unsolved).alias("unsolved"),
    )


def hotspots(kept: DataFrame, min_count: int = 5, limit: int | None = 100) -> DataFrame:
    """Largest (city, street_name, category) groups with at least ``min_count`` rows.

    Ordered by count descending, then the key ascending with nulls last; the
    first ``limit`` groups are kept (``None`` keeps all). The sort and limit
    plan as a per-partition top-k followed by a merge of at most ``limit``
    rows per task.
    """
    groups = kept.groupBy("city", "street_name", "category").agg(F.count(F.lit(1)).alias("incident_count"))
    return top_hotspots(groups, min_count, limit)


def top_hotspots(groups: DataFrame, min_count: int = 5, limit: int | None = 100) -> DataFrame:
    """The largest of (city, street_name, category, incident_count) groups; see :func:`hotspots`."""
    groups = groups.filter(F.col("incident_count") >= min_count)
    ordered = groups.orderBy(
        F.col("incident_count").desc(), F.col("city").asc_nulls_last(),
        F.col("street_name").asc_nulls_last(), F.col("category").asc_nulls_last())
    return ordered.limit(limit) if limit is not None else ordered


def build_city_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, category and month summary of incident and unsolved counts."""
    return stored(city_category_month(load_kept_incidents(spark, data_dir)), "city-category-month")


def build_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and city summary of totals, distinct categories and unsolved counts."""
    return stored(monthly_trend(load_kept_incidents(spark, data_dir)), "monthly-trend")


def build_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest city, street and category groups with at least five incidents."""
    return stored(hotspots(load_kept_incidents(spark, data_dir)), "hotspots")


def street_category_month(kept: DataFrame, unsolved: Column | None = None) -> DataFrame:
    """One row per (city, street_name, category, month): crime_count and unsolved_count.

    The finest grain any summary needs. It is far smaller than the rows (a
    street sees a handful of categories a month), and each of the three
    summaries is a sum over it.
    """
    unsolved = default_unsolved() if unsolved is None else unsolved
    return kept.groupBy("city", "street_name", "category", "month").agg(
        F.count(F.lit(1)).alias("crime_count"),
        F.count_if(unsolved).alias("unsolved_count"),
    )


def city_category_month_from_streets(streets: DataFrame) -> DataFrame:
    """:func:`city_category_month`, summed from :func:`street_category_month` rows."""
    grouped = streets.groupBy("city", "category", "month").agg(
        F.sum("crime_count").cast("long").alias("crime_count"),
        F.sum("unsolved_count").cast("long").alias("unsolved_count"),
    )
    return grouped.select(
        "city", "category", "month", "crime_count", "unsolved_count",
        exact_percent_decimal("unsolved_count", "crime_count", 4).alias("unsolved_pct"),
    )


def monthly_trend_from_summary(by_city: DataFrame) -> DataFrame:
    """:func:`monthly_trend`, rolled up from the city, category and month summary.

    That summary has one row per category, so counting its non-null
    categories counts the distinct categories.
    """
    return by_city.groupBy("month", "city").agg(
        F.sum("crime_count").cast("long").alias("total_crimes"),
        F.count("category").alias("crime_types"),
        F.sum("unsolved_count").cast("long").alias("unsolved"),
    )


def hotspots_from_streets(streets: DataFrame, min_count: int = 5, limit: int | None = 100) -> DataFrame:
    """:func:`hotspots`, summed from :func:`street_category_month` rows."""
    groups = streets.groupBy("city", "street_name", "category").agg(
        F.sum("crime_count").cast("long").alias("incident_count"))
    return top_hotspots(groups, min_count, limit)


def summary_paths(output_root: str) -> dict[str, str]:
    """Where :func:`write_summaries` puts the summaries of one run."""
    return {"city_category_month": os.path.join(output_root, "city-category-month"),
            "monthly_trend": os.path.join(output_root, "monthly-trend"),
            "hotspots": os.path.join(output_root, "hotspots")}


def write_summaries(kept: DataFrame, output_root: str) -> dict[str, str]:
    """Write the three summaries to folders under ``output_root``, which must not have them yet, and return their paths.

    The kept rows are read once: they are reduced to the street, category and
    month grain, which is stored, and the three summaries are sums over that
    stored table (the monthly one over the stored city summary). So the
    de-duplication behind ``kept`` runs once however many summaries there
    are, and a lost executor recomputes from the stored grain, not the rows.
    """
    spark = kept.sparkSession
    paths = summary_paths(output_root)
    streets = spark.read.parquet(write_parquet(street_category_month(kept), os.path.join(output_root, "street-category-month")))
    write_parquet(city_category_month_from_streets(streets), paths["city_category_month"])
    write_parquet(monthly_trend_from_summary(spark.read.parquet(paths["city_category_month"])), paths["monthly_trend"])
    write_parquet(hotspots_from_streets(streets), paths["hotspots"])
    return paths


# DuckDB statements of the three summaries, each extending the kept-rows CTE.
CITY_CATEGORY_MONTH_CTE = KEPT_INCIDENTS_CTE + """,
by_city AS (
  SELECT city, category, month, CAST(count(*) AS BIGINT) AS crime_count,
         CAST(count(*) FILTER (WHERE outcome_status IS NULL OR outcome_status = 'Under investigation') AS BIGINT) AS unsolved_count
  FROM kept GROUP BY city, category, month
)"""

MONTHLY_TREND_CTE = KEPT_INCIDENTS_CTE + """,
monthly AS (
  SELECT month, city, CAST(count(*) AS BIGINT) AS total_crimes,
         CAST(count(DISTINCT category) AS BIGINT) AS crime_types,
         CAST(count(*) FILTER (WHERE outcome_status IS NULL OR outcome_status = 'Under investigation') AS BIGINT) AS unsolved
  FROM kept GROUP BY month, city
)"""

HOTSPOTS_CTE = KEPT_INCIDENTS_CTE + """,
hotspots AS (
  SELECT city, street_name, category, CAST(count(*) AS BIGINT) AS incident_count
  FROM kept GROUP BY city, street_name, category
  HAVING count(*) >= 5
  ORDER BY incident_count DESC, city ASC NULLS LAST, street_name ASC NULLS LAST, category ASC NULLS LAST
  LIMIT 100
)"""

PERCENT_TENTHS_SQL = "sign({n}) * ((abs({n}) * 2000 + {d}) // (2 * NULLIF({d}, 0)))"


def percent_sql(n: str, d: str) -> str:
    """DuckDB text of the exact rounded percentage as a double."""
    return f"(CAST({PERCENT_TENTHS_SQL.format(n=n, d=d)} AS DOUBLE) / 10)"


BUILD_CITY_CATEGORY_MONTH_SQL = CITY_CATEGORY_MONTH_CTE + f"""
SELECT city, category, month, crime_count, unsolved_count,
       CAST({percent_sql('unsolved_count', 'crime_count')} AS DECIMAL(4,1)) AS unsolved_pct
FROM by_city"""

BUILD_MONTHLY_TREND_SQL = MONTHLY_TREND_CTE + "\nSELECT * FROM monthly"

BUILD_HOTSPOTS_SQL = HOTSPOTS_CTE + "\nSELECT * FROM hotspots"
