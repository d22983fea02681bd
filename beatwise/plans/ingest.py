"""Landing raw incident fetches into the typed, de-duplicated incident table.

A landed row is invalid when ``fetch_month`` or ``month`` is not ``YYYY-MM``
(month 01-12), or when ``latitude``/``longitude`` is non-empty text that is
not a decimal within -90..90 / -180..180. Invalid rows go to quarantine with a
reason. Of the valid rows, exact copies count once; among rows with a
non-empty ``crime_id`` one row per ``(crime_id, fetch_month, city)`` is kept,
the one loaded last. Rows with an empty ``crime_id`` (anti-social behaviour
has no id) have no key and are all kept.

Scale notes: the de-duplication is one hash shuffle on the key. Keyless rows
are spread by a 128-bit fingerprint of the whole row, so the hot keyless group
(a third of all rows may be anti-social behaviour in one city) is split
across every task instead of landing in one. Only the digest, never the long
``context`` text, takes part in the ordering, and downstream reports that
need four columns shuffle only those four plus the key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.fingerprint import row_fingerprint
from beatwise.functions.validation import coordinate_value, is_valid_coordinate, is_year_month
from beatwise.operators.checks import constraint_report, enforce, read_row_rules
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_incidents, write_parquet

KEY = ["crime_id", "fetch_month", "city"]
BAD_MONTH = "bad_month"
BAD_COORDINATES = "bad_coordinates"


def rejection_reason(df: DataFrame) -> Column:
    """Why a landed row is invalid, or null when it is valid."""
    months_ok = is_year_month(F.col("fetch_month")) & is_year_month(F.col("month"))
    coords_ok = (is_valid_coordinate(F.col("latitude"), 90.0)
                 & is_valid_coordinate(F.col("longitude"), 180.0))
    return (F.when(~months_ok, F.lit(BAD_MONTH))
            .when(~coords_ok, F.lit(BAD_COORDINATES)))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every invalid landed row, unchanged, with its reason; copies stay copies."""
    return raw.withColumn("reason", rejection_reason(raw)).filter(F.col("reason").isNotNull())


def valid_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(rejection_reason(raw).isNull())


def row_digest(df: DataFrame) -> Column:
    """128-bit fingerprint of the whole landed row; equal rows give equal fingerprints."""
    return row_fingerprint(schemas.INCIDENT_COLUMNS)


def keep_latest(valid: DataFrame) -> DataFrame:
    """One row per non-empty key (latest ``loaded_at``), exact copies once for keyless rows.

    Ties on ``loaded_at`` between different rows of one key go to the larger
    row digest, so the choice is deterministic for a given input and the
    same as the streaming ingest's running maximum.

    The kept row is the first of its group in that order: the one with no
    predecessor. Asking for "no predecessor" (``lag`` is null) rather than
    ``row_number() == 1`` keeps the plan to one sort after the shuffle; a
    row-number filter makes the optimizer add a map-side group limit, which
    sorts every landed row before the shuffle only to drop the few copies
    that happen to share a task (copies are a few percent of a fetch and
    usually arrive in different files).
    """
    keyless = F.coalesce(F.col("crime_id"), F.lit("")) == ""
    digest = row_digest(valid)
    group = Window.partitionBy(
        F.col("crime_id"), F.col("fetch_month"), F.col("city"),
        F.when(keyless, digest),
    ).orderBy(F.col("loaded_at").desc_nulls_last(), digest.desc())
    ranked = valid.withColumn("_previous", F.lag(F.lit(1)).over(group))
    return ranked.filter(F.col("_previous").isNull()).drop("_previous")


def typed_columns() -> list[Column]:
    """The columns of a landed row with coordinates as numbers (null where the text was empty)."""
    return [coordinate_value(F.col(c)).alias(c) if c in ("latitude", "longitude") else F.col(c) for c in schemas.INCIDENT_COLUMNS]


def typed(df: DataFrame, *more: str) -> DataFrame:
    """Coordinates as numbers (null where the text was empty); other columns, and those named in ``more``, as landed."""
    return df.select(*typed_columns(), *more)


def kept_from_raw(raw: DataFrame, *more: str) -> DataFrame:
    """The rows the ingest keeps, typed, from landed rows; further columns named in ``more`` stay with their rows."""
    return typed(keep_latest(valid_rows(raw)), *more)


def load_kept_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_from_raw(read_incidents(spark, data_dir))


def duplicate_keys(kept: DataFrame) -> DataFrame:
    """Non-empty keys that occur more than once in a kept table (should be none)."""
    return (kept.filter(F.col("crime_id") != "")
            .groupBy(*KEY).count().filter(F.col("count") > 1))


def run_ingest(spark: SparkSession, data_dir: str, output_root: str, rules: str | None = None) -> dict[str, str]:
    """Land the incident table: write kept rows partitioned by month and the quarantine.

    Within each month folder the files are sorted by city and crime id, so
    reads for one city or one crime skip most row groups.

    Each run writes to fresh folders under ``output_root``; the load fails if
    any kept row repeats a non-empty key. ``rules`` names a file of row rules
    (see :func:`beatwise.operators.checks.read_row_rules`); landed rows that
    violate one marked to stop a load end the run before anything is written.
    """
    raw = read_incidents(spark, data_dir)
    if rules:
        conditions, stopping = read_row_rules(spark, rules)
        if stopping:
            enforce(constraint_report(raw, {name: conditions[name] for name in stopping}), stopping)
    table_path = new_location(output_root, "incidents")
    quarantine_path = new_location(output_root, "incident-quarantine")
    write_parquet(quarantined_rows(raw), quarantine_path)
    write_parquet(kept_from_raw(raw), table_path, partition_by=["month"], sort_by=["city", "crime_id"])
    stored = spark.read.schema(schemas.INCIDENTS).parquet(table_path)
    if not duplicate_keys(stored).isEmpty():
        raise ValueError(f"kept incident table at {table_path} repeats a non-empty key")
    return {"table": table_path, "quarantine": quarantine_path}


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, de-duplicated incident table, without invalid rows."""
    paths = run_ingest(spark, data_dir, os.path.join(checkpoint_dir(spark), "beatwise"))
    return spark.read.schema(schemas.INCIDENTS).parquet(paths["table"]).select(*schemas.INCIDENT_COLUMNS)


def incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed incident rows the ingest rejects, each with its reason."""
    return quarantined_rows(read_incidents(spark, data_dir))


# The same landing rules in DuckDB SQL over the raw ``incidents`` table: a CTE
# named ``kept`` holding the rows the ingest keeps. Ties on loaded_at between
# different rows of one key are broken by text order of the remaining columns
# (the Spark job uses a digest; the data promises no such ties at test scale).
KEPT_INCIDENTS_CTE = r"""
WITH classified AS (
  SELECT *,
    CASE
      WHEN NOT (coalesce(regexp_full_match(fetch_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
                AND coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
        THEN 'bad_month'
      WHEN NOT ((latitude IS NULL OR latitude = ''
                 OR coalesce(regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                             AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90, false))
                AND (longitude IS NULL OR longitude = ''
                 OR coalesce(regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                             AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180, false)))
        THEN 'bad_coordinates'
    END AS reason
  FROM incidents
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY crime_id, fetch_month, city,
      CASE WHEN coalesce(crime_id, '') = '' THEN category END,
      CASE WHEN coalesce(crime_id, '') = '' THEN location_type END,
      CASE WHEN coalesce(crime_id, '') = '' THEN latitude END,
      CASE WHEN coalesce(crime_id, '') = '' THEN longitude END,
      CASE WHEN coalesce(crime_id, '') = '' THEN street_name END,
      CASE WHEN coalesce(crime_id, '') = '' THEN outcome_status END,
      CASE WHEN coalesce(crime_id, '') = '' THEN month END,
      CASE WHEN coalesce(crime_id, '') = '' THEN loaded_at END,
      CASE WHEN coalesce(crime_id, '') = '' THEN context END
    ORDER BY loaded_at DESC NULLS LAST, category, location_type, latitude, longitude,
             street_name, outcome_status, month, context) AS pick
  FROM classified WHERE reason IS NULL
),
kept AS (
  SELECT crime_id, fetch_month, city, category, location_type,
         CAST(NULLIF(latitude, '') AS DOUBLE) AS latitude,
         CAST(NULLIF(longitude, '') AS DOUBLE) AS longitude,
         street_name, outcome_status, month, loaded_at, context
  FROM ranked WHERE pick = 1
)"""

INGEST_INCIDENTS_SQL = KEPT_INCIDENTS_CTE + "\nSELECT * FROM kept"

INCIDENT_QUARANTINE_SQL = KEPT_INCIDENTS_CTE + """
SELECT crime_id, fetch_month, city, category, location_type, latitude, longitude,
       street_name, outcome_status, month, loaded_at, context, reason
FROM classified WHERE reason IS NOT NULL"""
