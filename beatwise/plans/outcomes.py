"""Jobs over the outcome change feed: date parsing, profiles, ages and applying updates."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.fingerprint import row_fingerprint
from beatwise.functions.dates import (
    calendar_age, display_day_mon_year, month_start, parse_day_month_year, weekday_sunday_zero,
)
from beatwise.operators.sequences import consecutive_step_counts
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, load_kept_incidents
from beatwise.plans.quality import distinct_messages
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_outcome_updates, stored, write_parquet


# What an applied message adds to an incident.
UPDATE_COLUMNS = [T.StructField("outcome_date", T.DateType()), T.StructField("outcome_recorded_at", T.TimestampNTZType())]


def with_outcome_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("outcome_day", parse_day_month_year(F.col("outcome_date")))


def weekday_profile(messages: DataFrame) -> DataFrame:
    dated = with_outcome_day(messages).filter(F.col("outcome_day").isNotNull())
    return (dated.groupBy(weekday_sunday_zero(F.col("outcome_day")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("messages")))


def year_over_year(messages: DataFrame, ts: str, years: list[int]) -> DataFrame:
    """Messages per month number, one column per year; null where a year has none that month."""
    stamped = (messages.withColumn("_year", F.year(ts)).filter(F.col("_year").isin(years))
               .withColumn("month_number", F.month(ts).cast("long")))
    pivoted = stamped.groupBy("month_number").pivot("_year", years).agg(F.count(F.lit(1)))
    return pivoted.select("month_number", *[F.col(str(y)).cast("long").alias(f"y{y}") for y in years])


def repeated_updates(messages: DataFrame, min_messages: int = 2) -> DataFrame:
    counts = messages.groupBy("crime_id").agg(F.count_distinct("update_id").alias("messages"))
    return counts.filter(F.col("messages") >= min_messages)


def parsed_dates(messages: DataFrame) -> DataFrame:
    dated = with_outcome_day(messages)
    return dated.select("update_id", "outcome_date", "outcome_day",
                        display_day_mon_year(F.col("outcome_day")).alias("outcome_display"))


def delay_age(messages: DataFrame) -> DataFrame:
    dated = with_outcome_day(messages).withColumn("_start", month_start(F.col("month")))
    dated = dated.filter(F.col("outcome_day").isNotNull() & F.col("_start").isNotNull())
    years, months, days = calendar_age(F.col("outcome_day"), F.col("_start"))
    return dated.select("update_id", years.alias("age_years"), months.alias("age_months"), days.alias("age_days"))


def latest_per_crime(messages: DataFrame) -> DataFrame:
    """Each crime's latest message: greatest recorded_at, then greatest update_id.

    A max over a struct keyed by (recorded_at, update_id) is a partial/final
    aggregation, so a crime with many messages is reduced before the shuffle.
    """
    latest = messages.groupBy("crime_id").agg(F.max(F.struct(
        "recorded_at", "update_id", "outcome_status", "outcome_date")).alias("_m"))
    return latest.select("crime_id", "_m.update_id", "_m.outcome_status", "_m.outcome_date", "_m.recorded_at")


def keyless_row(columns: Sequence[str | Column]) -> Column:
    """A fingerprint of the whole row for incidents with an empty or null crime_id, null for others."""
    return F.when(F.coalesce(F.col("crime_id"), F.lit("")) == "", row_fingerprint(columns))


def crime_or_row(row: Column) -> Column:
    """By what incidents are matched: ``row`` (see :func:`keyless_row`), or else a fingerprint of the crime id."""
    return F.coalesce(row, row_fingerprint(["crime_id"]))


def apply_updates(kept: DataFrame, messages: DataFrame, match: str | None = None) -> DataFrame:
    """Bring kept incident outcomes up to date from each crime's latest message.

    Rows with an empty or null crime_id match no message. They join on a
    fingerprint of the row instead, so they spread evenly and none is lost.
    ``match`` names a column of ``kept`` that holds :func:`crime_or_row` already; the result keeps it.
    """
    # Grouped by the fingerprint that they join on, messages are shuffled by crime once.
    latest = latest_per_crime(messages.filter(F.col("crime_id") != "").withColumn("crime_id", row_fingerprint(["crime_id"]))).select(
        F.col("crime_id").alias("_crime"),
        F.col("outcome_status").alias("_status"), F.col("outcome_date").alias("_date"), F.col("recorded_at").alias("_recorded_at"))
    matched = kept if match else kept.withColumn("_match", crime_or_row(keyless_row(kept.columns)))
    joined = matched.join(latest, F.col(match or "_match") == F.col("_crime"), "left")
    newer = F.coalesce(F.col("_recorded_at") > F.col("loaded_at"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in schemas.INCIDENT_COLUMNS if c != "outcome_status"],
        F.when(newer, F.col("_status")).otherwise(F.col("outcome_status")).alias("outcome_status"),
        F.when(newer, parse_day_month_year(F.col("_date"))).alias("outcome_date"),
        F.when(newer, F.col("_recorded_at")).alias("outcome_recorded_at"),
        *([match] if match else []),
    ).select(*schemas.INCIDENT_COLUMNS, "outcome_date", "outcome_recorded_at", *([match] if match else []))


def unmatched_messages(kept: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages whose crime_id matches no kept incident; they change nothing and are reported."""
    # Fingerprints are a quarter as long as the ids. A crime has at most a row for each fetch and city, so searching for repeated ones would save nothing.
    ids = kept.filter(F.col("crime_id") != "").select(row_fingerprint(["crime_id"]).alias("_id"))
    return messages.withColumn("_id", row_fingerprint(["crime_id"])).join(ids, "_id", "left_anti").select(*messages.columns)


def run_apply_outcome_updates(spark: SparkSession, data_dir: str, output_root: str) -> dict[str, str]:
    """Write the updated incident table and the unmatched messages to fresh folders.

    Copies of a message can't change which one is a crime's latest, so they are
    dropped among the unmatched ones only.
    """
    kept = stored(load_kept_incidents(spark, data_dir), "incidents")
    messages = read_outcome_updates(spark, data_dir)
    table = write_parquet(apply_updates(kept, messages), new_location(output_root, "incidents-updated"),
                          partition_by=["month"])
    unmatched = write_parquet(distinct_messages(unmatched_messages(kept, messages)), new_location(output_root, "unmatched-messages"))
    return {"table": table, "unmatched": unmatched}


def status_transitions(messages: DataFrame) -> DataFrame:
    """How often each outcome status follows another between consecutive messages of one crime.

    Messages of a crime are taken in recording order (``recorded_at``, then
    ``update_id``); replayed copies count once. A crime's first message has
    no earlier status and starts no step. The ordering is range-partitioned
    rather than grouped by crime, so a crime with a large share of all
    messages is spread over many tasks (see :mod:`beatwise.operators.sequences`).
    """
    # Counting stored rows reads file footers only.
    steps = consecutive_step_counts(distinct_messages(messages), "crime_id", ["recorded_at", "update_id"],
                                    "outcome_status", rows=messages.count())
    return steps.select(F.col("prev_value").alias("from_status"), F.col("value").alias("to_status"),
                        F.col("steps").alias("transitions"))


# --- (spark, data_dir) entry points ------------------------------------------------

def _messages(spark, data_dir):
    return distinct_messages(read_outcome_updates(spark, data_dir))


def outcome_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome messages per weekday of the outcome date, Sunday as 0."""
    return weekday_profile(_messages(spark, data_dir))


def outcome_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome messages per month number, one column per recording year (2024, 2025)."""
    return year_over_year(_messages(spark, data_dir), "recorded_at", [2024, 2025])


def crimes_with_repeated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes with more than one outcome message."""
    return repeated_updates(_messages(spark, data_dir))


def parse_outcome_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome date text as dates and as 'DD Mon YYYY'."""
    return parsed_dates(_messages(spark, data_dir))


def outcome_delay_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar age from the incident month to the outcome date."""
    return delay_age(_messages(spark, data_dir))


def apply_outcome_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept incidents with outcomes brought up to date from the change feed."""
    paths = run_apply_outcome_updates(spark, data_dir, os.path.join(checkpoint_dir(spark), "beatwise"))
    updated = T.StructType([*schemas.INCIDENTS.fields, *UPDATE_COLUMNS])
    return spark.read.schema(updated).parquet(paths["table"]).select(*updated.names)


def outcome_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each status-to-status step in the outcome message history of crimes."""
    return status_transitions(read_outcome_updates(spark, data_dir))


_DEDUP = "(SELECT DISTINCT ON (update_id) * FROM outcome_updates)"
_DAY = ("CASE WHEN regexp_full_match(outcome_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
        "THEN CAST(try_strptime(outcome_date, '%d/%m/%Y') AS DATE) END")

OUTCOME_WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT {_DAY} AS day FROM {_DEDUP})
SELECT CAST(dayofweek(day) AS BIGINT) AS weekday, CAST(count(*) AS BIGINT) AS messages FROM d
WHERE day IS NOT NULL GROUP BY 1"""

OUTCOME_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (SELECT year(recorded_at) AS y, month(recorded_at) AS mn FROM {_DEDUP} WHERE year(recorded_at) IN (2024, 2025))
SELECT CAST(mn AS BIGINT) AS month_number,
       CAST(nullif(count(*) FILTER (WHERE y = 2024), 0) AS BIGINT) AS y2024,
       CAST(nullif(count(*) FILTER (WHERE y = 2025), 0) AS BIGINT) AS y2025
FROM m GROUP BY mn"""

CRIMES_WITH_REPEATED_UPDATES_SQL = """
SELECT crime_id, CAST(count(DISTINCT update_id) AS BIGINT) AS messages FROM outcome_updates
GROUP BY crime_id HAVING count(DISTINCT update_id) > 1"""

PARSE_OUTCOME_DATES_SQL = f"""
WITH d AS (SELECT update_id, outcome_date, {_DAY} AS outcome_day FROM {_DEDUP})
SELECT update_id, outcome_date, outcome_day, strftime(outcome_day, '%d %b %Y') AS outcome_display FROM d"""

OUTCOME_DELAY_AGE_SQL = f"""
WITH d AS (SELECT update_id, {_DAY} AS e, CAST(try_strptime(month || '-01', '%Y-%m-%d') AS DATE) AS s FROM {_DEDUP}),
o AS (SELECT update_id, e >= s AS fwd, CASE WHEN e >= s THEN s ELSE e END AS lo, CASE WHEN e >= s THEN e ELSE s END AS hi
      FROM d WHERE e IS NOT NULL AND s IS NOT NULL),
f AS (SELECT update_id, fwd, lo, year(hi) - year(lo) AS y, month(hi) - month(lo) AS m, day(hi) - day(lo) AS dd FROM o),
g AS (SELECT update_id, fwd, y, CASE WHEN dd < 0 THEN m - 1 ELSE m END AS m,
             CASE WHEN dd < 0 THEN dd + day(last_day(lo)) ELSE dd END AS dd FROM f),
h AS (SELECT update_id, fwd, CASE WHEN m < 0 THEN y - 1 ELSE y END AS y, CASE WHEN m < 0 THEN m + 12 ELSE m END AS m, dd FROM g)
SELECT update_id, CAST(CASE WHEN fwd THEN y ELSE -y END AS BIGINT) AS age_years,
       CAST(CASE WHEN fwd THEN m ELSE -m END AS BIGINT) AS age_months,
       CAST(CASE WHEN fwd THEN dd ELSE -dd END AS BIGINT) AS age_days
FROM h"""

APPLY_OUTCOME_UPDATES_SQL = KEPT_INCIDENTS_CTE + f""",
latest AS (SELECT crime_id, arg_max({{'st': outcome_status, 'dt': outcome_date}}, (recorded_at, update_id)) AS m,
                  max(recorded_at) AS rec
           FROM {_DEDUP} WHERE crime_id <> '' GROUP BY crime_id),
j AS (SELECT kept.*, latest.m.st AS st, latest.m.dt AS dt, latest.rec,
             coalesce(latest.rec > kept.loaded_at, false) AS newer
      FROM kept LEFT JOIN latest ON kept.crime_id = latest.crime_id AND kept.crime_id <> '')
SELECT crime_id, fetch_month, city, category, location_type, latitude, longitude, street_name,
       CASE WHEN newer THEN st ELSE outcome_status END AS outcome_status, month, loaded_at, context,
       CASE WHEN newer AND regexp_full_match(dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(dt, '%d/%m/%Y') AS DATE) END AS outcome_date,
       CASE WHEN newer THEN rec END AS outcome_recorded_at
FROM j"""

OUTCOME_STATUS_TRANSITIONS_SQL = f"""
WITH m AS (SELECT crime_id, recorded_at, update_id, outcome_status FROM {_DEDUP}),
s AS (SELECT crime_id, outcome_status AS to_status,
             lag(crime_id) OVER (ORDER BY crime_id, recorded_at, update_id) AS prev_crime,
             lag(outcome_status) OVER (ORDER BY crime_id, recorded_at, update_id) AS from_status
      FROM m)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM s WHERE prev_crime = crime_id GROUP BY from_status, to_status"""
