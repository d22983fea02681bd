"""Near repeats: whether a crime raises the risk of further ones close by in the following months."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import month_index
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, load_kept_incidents
from beatwise.sources.tables import stored

EARTH_RADIUS = 6_371_000.0


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))))


def _cells(width: float) -> list[Column]:
    """The cube of space that a place lies in. Cubes have no seam at a pole or at the date line, as degrees have."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS / width)).alias(name) for axis, name in zip(axes, "xyz")]


def near_pairs(places: DataFrame, radius: float) -> DataFrame:
    """(city, months_apart, near_pairs) from places with their number of crimes ``n`` in a month.

    Two places within the radius lie in the same or in touching cubes of that
    width, so only those are compared. Half of a cube's neighbours are enough,
    since pairs have no direction.
    """
    # A little more than the radius makes up for rounding.
    placed = places.select("*", *_cells(radius * 1.001), F.struct("latitude", "longitude", "month_number").alias("place"))
    steps = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if (a, b, c) >= (0, 0, 0)]
    reaching = placed.select("city", "place", "n", F.inline(F.array(*[
        F.struct((F.col("x") + a).alias("x"), (F.col("y") + b).alias("y"), (F.col("z") + c).alias("z"), F.lit((a, b, c) == (0, 0, 0)).alias("same_cell"))
        for a, b, c in steps])))
    other = placed.select("city", "x", "y", "z", F.col("place").alias("other"), F.col("n").alias("other_n"))
    pairs = reaching.join(other, ["city", "x", "y", "z"]).filter(
        (~F.col("same_cell") | (F.col("place") < F.col("other")))
        & (distance(F.col("place.latitude"), F.col("place.longitude"), F.col("other.latitude"), F.col("other.longitude")) <= radius))
    apart = F.abs(F.col("place.month_number") - F.col("other.month_number")).alias("months_apart")
    together = places.filter("n > 1").select("city", F.lit(0).alias("months_apart"), F.expr("n * (n - 1) div 2").alias("found"))
    found = pairs.select("city", apart, (F.col("n") * F.col("other_n")).alias("found")).unionByName(together)
    return found.groupBy("city", "months_apart").agg(F.sum("found").alias("near_pairs"))


def near_repeats(kept: DataFrame, category: str, radius: float) -> DataFrame:
    """Pairs of crimes per city and months between them, and how many are near against what chance would give.

    A crime fetched several times counts as last fetched. All pairs are counted
    from monthly totals; only near ones are ever formed, and crimes at one
    place in one month count as one row. Crimes without an id, a city or a
    place are left out.
    """
    crimes = kept.filter((F.col("category") == category) & (F.col("crime_id") != "") & F.col("city").isNotNull()
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    last = crimes.groupBy("city", "crime_id").agg(F.max_by(F.struct("latitude", "longitude", month_index(F.col("month")).alias("month_number")), "fetch_month").alias("at"))
    places = stored(last.groupBy("city", "at.latitude", "at.longitude", "at.month_number").agg(F.count(F.lit(1)).alias("n")), "places")
    months = places.groupBy("city", "month_number").agg(F.sum("n").alias("n"))
    later = months.select("city", F.col("month_number").alias("later"), F.col("n").alias("later_n"))
    counted = F.when(F.col("later") == F.col("month_number"), F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("later_n"))
    pairs = months.join(later, "city").filter("later >= month_number").groupBy("city", (F.col("later") - F.col("month_number")).alias("months_apart")).agg(
        F.sum(counted).alias("pairs")).filter("pairs > 0")
    in_city = Window.partitionBy("city")
    rows = pairs.join(near_pairs(places, radius), ["city", "months_apart"], "left").fillna(0, ["near_pairs"])
    rows = rows.withColumn("expected_near", F.col("pairs") * F.sum("near_pairs").over(in_city) / F.sum("pairs").over(in_city))
    return rows.select("city", F.col("months_apart").cast("long").alias("months_apart"), "pairs", "near_pairs", "expected_near",
                       F.when(F.col("expected_near") > 0, F.col("near_pairs") / F.col("expected_near")).alias("ratio"))


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burglaries within 200 metres of each other, by city and months between them."""
    return near_repeats(load_kept_incidents(spark, data_dir), "burglary", 200.0)


NEAR_REPEAT_BURGLARIES_SQL = KEPT_INCIDENTS_CTE + """,
crimes AS (
  SELECT city, crime_id, radians(latitude) AS lat, radians(longitude) AS lon, CAST(month[1:4] AS BIGINT) * 12 + CAST(month[6:7] AS BIGINT) AS m
  FROM kept WHERE category = 'burglary' AND crime_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, crime_id ORDER BY fetch_month DESC) = 1
),
counted AS (
  SELECT a.city, abs(a.m - b.m) AS months_apart, CAST(count(*) AS BIGINT) AS pairs,
         CAST(count(*) FILTER (WHERE 2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 200) AS BIGINT) AS near_pairs
  FROM crimes a JOIN crimes b ON a.city = b.city AND a.crime_id < b.crime_id GROUP BY ALL
)
SELECT *, CAST(pairs * sum(near_pairs) OVER c / sum(pairs) OVER c AS DOUBLE) AS expected_near,
       CAST(near_pairs / nullif(pairs * sum(near_pairs) OVER c / sum(pairs) OVER c, 0) AS DOUBLE) AS ratio
FROM counted WINDOW c AS (PARTITION BY city)"""
