"""Declared schemas of the landed tables and of the typed incident table.

Tables are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw incidents, one row per incident per monthly fetch, as landed.
RAW_INCIDENTS = T.StructType([
    T.StructField("crime_id", T.StringType()),
    T.StructField("fetch_month", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("outcome_status", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("context", T.StringType()),
])

# The typed, de-duplicated incident table that the ingest keeps.
INCIDENTS = T.StructType([
    f if f.name not in ("latitude", "longitude") else T.StructField(f.name, T.DoubleType())
    for f in RAW_INCIDENTS.fields
])

OUTCOME_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("crime_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("outcome_status", T.StringType()),
    T.StructField("outcome_date", T.StringType()),
    T.StructField("officer_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

OFFICERS = T.StructType([
    T.StructField("officer_id", T.LongType()),
    T.StructField("supervisor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("force_code", T.StringType()),
    T.StructField("force_name", T.StringType()),
    T.StructField("rank_title", T.StringType()),
    T.StructField("specialisms", T.StringType()),
    T.StructField("salary", T.DecimalType(10, 2)),
    T.StructField("joined_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

FORCES = T.StructType([
    T.StructField("force_code", T.StringType()),
    T.StructField("force_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("founded_on", T.DateType()),
])

TABLES = {
    "incidents": RAW_INCIDENTS,
    "outcome_updates": OUTCOME_UPDATES,
    "officers": OFFICERS,
    "forces": FORCES,
}

INCIDENT_COLUMNS = [f.name for f in RAW_INCIDENTS.fields]
