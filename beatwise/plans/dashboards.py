"""Tables for dashboards: every subtotal in one table, a star schema with lasting keys, and dense areas on the map."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.text import capitalise_words, collapse_spaces
from beatwise.operators.changes import assign_serials
from beatwise.operators.components import connected_components
from beatwise.operators.patterns import dominant_by
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, keep_latest, load_kept_incidents, valid_rows
from beatwise.plans.marts import street_category_month
from beatwise.session import checkpoint_dir
from beatwise.sources.tables import new_location, read_forces, read_incidents, stored, write_parquet

GROUPING = ("city", "category", "month")


def subtotals(kept: DataFrame) -> DataFrame:
    """One row per group of each of the eight subsets of city, category and month, told apart by ``by_`` flags.

    Rows are first reduced to street, category and month, so only that much
    smaller table is repeated once per subset. Streets are counted distinctly
    in every group, since their numbers don't add up.
    """
    grain = street_category_month(kept).withColumn(
        "_street", F.when(F.col("street_name").isNotNull(), F.struct(F.col("city").alias("in_city"), "street_name")))
    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in GROUPING]
    groups = grain.cube(*GROUPING).agg(
        *flags, F.sum("crime_count").alias("incident_count"), F.sum("unsolved_count").alias("unsolved_count"), F.count_distinct("_street").alias("streets"))
    return groups.select(*[f"by_{c}" for c in GROUPING], *GROUPING, "incident_count", "unsolved_count", "streets")


# --- star schema ------------------------------------------------------------------------

#: What identifies a row of each dimension.
DIMENSIONS = {"month": ["month"], "city": ["city"], "category": ["category"], "street": ["city", "street_name"], "outcome": ["outcome_status"]}


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _lasting_keys(values: DataFrame, columns: list[str], key: str, known: DataFrame | None) -> DataFrame:
    """``columns`` and ``key`` for every distinct value: known ones as they are, new ones with keys after the greatest."""
    new, greatest = values.select(*columns).distinct(), 0
    if known is not None:
        known = known.select(*columns, key)
        new = new.join(known, _same(new, known, columns), "left_anti")
        greatest = known.agg(F.max(key)).first()[0] or 0
    # Null flags tell null from empty text in the order.
    order = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    numbered = assign_serials(new, order, key, start_after=greatest).select(*columns, key)
    return numbered if known is None else known.unionByName(numbered)


def write_star_schema(kept: DataFrame, forces: DataFrame, output_root: str, previous: dict[str, str] | None = None) -> dict[str, str]:
    """Write a fact table of keys and counts, and one table per dimension, to fresh folders.

    ``previous`` has the paths that an earlier load returned: values seen then
    keep their keys. Null is a value with a key of its own in every dimension.
    Attributes such as a city's region are those of this load. Fails if a fact
    has a key that its dimension lacks.
    """
    spark = kept.sparkSession
    rows = kept.withColumn("street_name", capitalise_words(collapse_spaces(F.col("street_name"))))
    facts = stored(rows.groupBy("month", "city", "category", "street_name", "outcome_status").agg(F.count(F.lit(1)).alias("incident_count")), "star-facts")
    region = forces.filter("city is not null").groupBy(F.col("city").alias("_city")).agg(F.min_by("region_name", "force_code").alias("region_name"))
    paths = {}
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        dimension = _lasting_keys(facts, columns, key, spark.read.parquet(previous[name]) if previous else None)
        if name == "month":
            dimension = dimension.select(key, "month", F.substring("month", 1, 4).cast("long").alias("year"), F.substring("month", 6, 2).cast("long").alias("month_number"))
        if name == "city":
            dimension = dimension.join(region, F.col("city") == F.col("_city"), "left").select(key, "city", "region_name")
        paths[name] = write_parquet(dimension, new_location(output_root, f"dimension-{name}"))
        values = spark.read.parquet(paths[name]).select(key, *[F.col(c).alias(f"_{c}") for c in columns])
        facts = facts.join(values, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), "left").drop(*[f"_{c}" for c in columns])
    keys = [f"{name}_key" for name in DIMENSIONS]
    paths["facts"] = write_parquet(facts.select(*keys, "incident_count"), new_location(output_root, "facts"))
    lost = spark.read.parquet(paths["facts"]).filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
    if not lost.isEmpty():
        raise ValueError(f"facts at {paths['facts']} have keys that no dimension has")
    return paths


def read_star_schema(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stored facts joined to their dimensions."""
    rows = spark.read.parquet(paths["facts"])
    for name in DIMENSIONS:
        dimension = spark.read.parquet(paths[name])
        rows = rows.join(dimension.drop("city") if name == "street" else dimension, f"{name}_key")
    return rows.select(*[f"{name}_key" for name in DIMENSIONS], "month", "year", "month_number", "city", "region_name", "category", "street_name",
                       "outcome_status", "incident_count")


# --- areas --------------------------------------------------------------------------------

#: Cells are hundredths of a degree wide; a dense one holds more rows than this.
DENSE = 50
#: More than there are cells along a parallel, so that a cell's number orders by latitude, then longitude.
ROW_OF_CELLS = 40_000


def cell_number(coordinate: Column) -> Column:
    """Hundredths of a degree, rounded down, from decimal text of any length and without binary rounding."""
    part = lambda i: F.regexp_extract(coordinate, r"^([+-]?)([0-9]*)[.]?([0-9]{0,2})([0-9]*)\z", i)
    hundredths = F.concat(F.lit("0"), part(2), F.rpad(part(3), 2, "0")).cast("long")
    beyond = part(4).rlike("[1-9]").cast("long")
    return F.when(part(1) == "-", -hundredths - beyond).otherwise(hundredths)


def dense_areas(landed: DataFrame, dense: int = DENSE) -> DataFrame:
    """Connected areas of cells with more than ``dense`` incidents each; cells touch at a side or a corner.

    ``landed`` has coordinates as text. Rows are reduced to cells and
    categories first; only dense cells are linked.
    """
    placed = landed.filter("latitude <> '' and longitude <> ''").select(
        cell_number(F.col("latitude")).alias("lat_cell"), cell_number(F.col("longitude")).alias("lon_cell"), "category",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    number = lambda lat, lon: (lat + 9_000) * ROW_OF_CELLS + lon + 18_000
    by_category = stored(placed.groupBy("lat_cell", "lon_cell", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")), "cells")
    cells = stored(by_category.groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("n")).filter(F.col("n") > dense)
                   .withColumn("cell", number(F.col("lat_cell"), F.col("lon_cell"))), "dense-cells")
    # Half of the neighbours are enough, since links have no direction; the cell itself makes lone cells appear.
    near = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    reached = cells.select(F.col("cell").alias("src"), F.explode(F.array(*[
        F.struct((F.col("lat_cell") + a).alias("lat"), (F.col("lon_cell") + b).alias("lon")) for a, b in near])).alias("to"))
    reached = reached.filter("to.lon between -18000 and 18000").select("src", number(F.col("to.lat"), F.col("to.lon")).alias("dst"))
    links = reached.join(cells.select(F.col("cell").alias("dst")), "dst", "left_semi")
    areas = connected_components(links).select(F.col("id").alias("cell"), F.col("component").alias("area"))
    members = by_category.withColumn("cell", number(F.col("lat_cell"), F.col("lon_cell"))).join(areas, "cell")
    sums = members.groupBy("area", "category").agg(F.sum("n").alias("n"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"))
    named = F.when(F.col("category").isNotNull(), F.col("n")).otherwise(0)
    found = sums.groupBy("area").agg(
        F.sum("n").alias("incidents"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"), dominant_by(named, F.col("category")).alias("top"))
    counts = areas.groupBy("area").agg(F.count(F.lit(1)).alias("cells"))
    return found.join(counts, "area").select(
        (F.floor(F.col("area") / ROW_OF_CELLS) - 9_000).alias("lat_cell"), (F.col("area") % ROW_OF_CELLS - 18_000).alias("lon_cell"), "cells", "incidents",
        (F.col("latitude") / F.col("incidents")).alias("centre_latitude"), (F.col("longitude") / F.col("incidents")).alias("centre_longitude"),
        F.col("top.label").alias("dominant_category"))


# --- (spark, data_dir) entry points -------------------------------------------------

def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subtotal of the kept incidents by city, category and month."""
    return subtotals(load_kept_incidents(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept incidents as stored facts and dimensions, joined for reading."""
    root = os.path.join(checkpoint_dir(spark), "beatwise")
    return read_star_schema(spark, write_star_schema(load_kept_incidents(spark, data_dir), read_forces(spark, data_dir), root))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas dense in kept incidents."""
    return dense_areas(keep_latest(valid_rows(read_incidents(spark, data_dir))))


# --- DuckDB statements -----------------------------------------------------------------

DASHBOARD_SUBTOTALS_SQL = KEPT_INCIDENTS_CTE + """
SELECT grouping(city) = 0 AS by_city, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month, city, category, month,
       count(*) AS incident_count, count(*) FILTER (WHERE outcome_status IS NULL OR outcome_status = 'Under investigation') AS unsolved_count,
       count(DISTINCT street) AS streets
FROM (SELECT *, CASE WHEN street_name IS NOT NULL THEN {'c': city, 's': street_name} END AS street FROM kept)
GROUP BY CUBE (city, category, month)"""

HOTSPOT_AREAS_SQL = KEPT_INCIDENTS_CTE.replace("WITH classified", "WITH RECURSIVE classified") + """,
texts AS (
  SELECT category, CAST(latitude AS DECIMAL(38, 20)) AS lat, CAST(longitude AS DECIMAL(38, 20)) AS lon
  FROM ranked WHERE pick = 1 AND latitude <> '' AND longitude <> ''
),
placed AS (SELECT *, CAST(floor(lat * 100) AS BIGINT) AS a, CAST(floor(lon * 100) AS BIGINT) AS b FROM texts),
cells AS (SELECT a, b FROM placed GROUP BY a, b HAVING count(*) > 50),
reach AS (
  SELECT a, b, a AS x, b AS y FROM cells
  UNION
  SELECT r.a, r.b, c.a, c.b FROM reach r JOIN cells c ON abs(c.a - r.x) <= 1 AND abs(c.b - r.y) <= 1
),
areas AS (SELECT x AS a, y AS b, min((a, b)) AS area FROM reach GROUP BY x, y),
members AS (SELECT p.*, area FROM placed p JOIN areas USING (a, b)),
tops AS (
  SELECT area, category FROM members WHERE category IS NOT NULL GROUP BY area, category
  QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, category) = 1
)
SELECT area[1] AS lat_cell, area[2] AS lon_cell, count(DISTINCT (a, b)) AS cells, count(*) AS incidents,
       CAST(avg(lat) AS DOUBLE) AS centre_latitude, CAST(avg(lon) AS DOUBLE) AS centre_longitude, any_value(t.category) AS dominant_category
FROM members m LEFT JOIN tops t USING (area) GROUP BY area"""

#: The wide rows without their keys, whose values are free.
STAR_SCHEMA_ROWS_SQL = KEPT_INCIDENTS_CTE + """,
regions AS (SELECT city, arg_min(region_name, force_code) AS region_name FROM forces WHERE city IS NOT NULL GROUP BY city)
SELECT month, CAST(month[1:4] AS BIGINT) AS year, CAST(month[6:7] AS BIGINT) AS month_number, city, region_name, category,
       street_name, outcome_status, count(*) AS incident_count
FROM kept LEFT JOIN regions USING (city) GROUP BY ALL"""
