"""What was known when: each crime's outcomes as dated periods, and reports as of a past date.

Two sources state outcomes: every fetch of an incident, at the time it was
loaded, and every outcome message, at the time it was recorded. Periods are
derived from the instants of the statements alone, so the order in which rows
arrive doesn't matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import month_start
from beatwise.functions.numeric import exact_percent
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, load_kept_incidents, valid_rows
from beatwise.plans.marts import UNDER_INVESTIGATION
from beatwise.plans.quality import distinct_messages
from beatwise.session import checkpoint_dir
from beatwise.sources.tables import new_location, read_incidents, read_outcome_updates, write_parquet

AGES = range(1, 7)


def outcome_statements(raw: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per crime and instant: crime_id, stated_at, outcome_status, differing.

    Of several statements at one instant an incident row counts before a
    message, then the message with the greatest id, then the greatest status,
    null lowest. ``differing`` tells whether their statuses differ. Messages
    about crimes without a valid incident row, and statements without an
    instant, are left out.
    """
    incidents = valid_rows(raw).filter("crime_id <> ''")
    fetched = incidents.select("crime_id", F.col("loaded_at").alias("stated_at"), F.lit(True).alias("is_incident"),
                               F.lit(None).cast("long").alias("update_id"), "outcome_status")
    known = incidents.select("crime_id").distinct()
    recorded = distinct_messages(messages).join(known, "crime_id", "left_semi").select(
        "crime_id", F.col("recorded_at").alias("stated_at"), F.lit(False).alias("is_incident"), "update_id", "outcome_status")
    # The greatest struct is kept; null is the smallest value in each place.
    statement = F.struct("is_incident", "update_id", "outcome_status")
    status = F.col("outcome_status")
    found = fetched.unionByName(recorded).filter("stated_at is not null").groupBy("crime_id", "stated_at").agg(
        F.max(statement).alias("_statement"), F.min(status).alias("_least"), F.max(status).alias("_most"),
        F.count(status).alias("_stated"), F.count(F.lit(1)).alias("_all"))
    differing = F.coalesce((F.col("_least") != F.col("_most")) | (F.col("_stated") < F.col("_all")), F.lit(False)) & (F.col("_stated") > 0)
    return found.select("crime_id", "stated_at", F.col("_statement.outcome_status").alias("outcome_status"), differing.alias("differing"))


def status_periods(statements: DataFrame) -> DataFrame:
    """Periods in which a crime's stated status stayed the same, null being a status too.

    A period lasts from its first statement to the crime's next period, so a
    crime's periods leave no gap and never overlap; the last has no end.
    """
    along = Window.partitionBy("crime_id").orderBy("stated_at")
    before = statements.withColumn("_before", F.lag(F.struct("outcome_status")).over(along))
    starts = before.filter(F.col("_before").isNull() | ~F.col("_before.outcome_status").eqNullSafe(F.col("outcome_status")))
    until = F.lead("stated_at").over(along)
    return starts.select("crime_id", "outcome_status", F.col("stated_at").alias("valid_from"), until.alias("valid_to"),
                         until.isNull().alias("is_current"))


def run_outcome_history(spark: SparkSession, data_dir: str, output_root: str) -> dict[str, str]:
    """Write the history, and the crimes with differing statuses at one instant, to fresh folders.

    The statements behind both are stored first, so the landed tables are read
    and reduced once.
    """
    statements = outcome_statements(read_incidents(spark, data_dir), read_outcome_updates(spark, data_dir))
    stored = spark.read.schema(statements.schema).parquet(write_parquet(statements, new_location(output_root, "outcome-statements")))
    return {
        "history": write_parquet(status_periods(stored), new_location(output_root, "outcome-history")),
        "differing": write_parquet(stored.filter("differing").select("crime_id", "stated_at"), new_location(output_root, "differing-statements")),
    }


def resolved_at_ages(kept: DataFrame, history: DataFrame, known_until, ages: range = AGES) -> DataFrame:
    """Per city, month and age in months: the month's crimes, and how many were resolved at that age.

    An age's instant is midnight at the start of the calendar month so many
    months later. Instants after ``known_until`` (a column or value) give no row. A
    crime is resolved if its status then is neither null nor under
    investigation.
    """
    crimes = kept.filter("crime_id <> ''").select("city", "month", "crime_id").distinct()
    instants = {age: F.add_months(month_start(F.col("month")), age).cast("timestamp_ntz") for age in ages}
    resolved = history.filter(F.col("outcome_status") != UNDER_INVESTIGATION)
    # Periods don't overlap, so a crime counts at most once at each age.
    hits = crimes.join(resolved, "crime_id").select("city", "month", F.lit(0).alias("crimes"), *[
        ((F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") > at, F.lit(True))).cast("int").alias(f"age{age}") for age, at in instants.items()])
    alone = crimes.select("city", "month", F.lit(1).alias("crimes"), *[F.lit(0).alias(f"age{age}") for age in ages])
    sums = hits.unionByName(alone).groupBy("city", "month").agg(*[F.sum(c).alias(c) for c in ("crimes", *[f"age{age}" for age in ages])])
    rows = sums.select("city", "month", "crimes", F.inline(F.array(*[
        F.struct(F.lit(age).cast("long").alias("age_months"), at.alias("_at"), F.col(f"age{age}").alias("resolved")) for age, at in instants.items()])))
    return rows.filter(F.col("_at") <= known_until).select(
        "city", "month", "age_months", "crimes", "resolved", exact_percent("resolved", "crimes").alias("resolved_pct"))


# --- (spark, data_dir) entry points -------------------------------------------------

def build_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crime's outcomes as dated periods, from fetches and outcome messages."""
    paths = run_outcome_history(spark, data_dir, os.path.join(checkpoint_dir(spark), "beatwise"))
    return spark.read.parquet(paths["history"])


def resolution_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's crimes resolved one to six months after the month they happened in."""
    known_until = read_outcome_updates(spark, data_dir).agg(F.max("recorded_at")).scalar()
    return resolved_at_ages(load_kept_incidents(spark, data_dir), build_outcome_history(spark, data_dir), known_until)


# --- DuckDB statements -----------------------------------------------------------------

OUTCOME_HISTORY_CTE = KEPT_INCIDENTS_CTE + """,
known AS (SELECT * FROM classified WHERE reason IS NULL AND crime_id <> ''),
statements AS (
  SELECT crime_id, loaded_at AS stated_at, 1 AS is_incident, NULL AS update_id, outcome_status FROM known
  UNION ALL
  SELECT DISTINCT crime_id, recorded_at, 0, update_id, outcome_status FROM outcome_updates
  WHERE crime_id IN (SELECT crime_id FROM known)
),
instants AS (
  SELECT crime_id, stated_at, outcome_status FROM statements
  QUALIFY row_number() OVER (PARTITION BY crime_id, stated_at
                             ORDER BY is_incident DESC, update_id DESC NULLS LAST, outcome_status DESC NULLS LAST) = 1
),
changes AS (
  SELECT * FROM instants
  WINDOW along AS (PARTITION BY crime_id ORDER BY stated_at)
  QUALIFY row_number() OVER along = 1 OR outcome_status IS DISTINCT FROM lag(outcome_status) OVER along
),
history AS (
  SELECT crime_id, outcome_status, stated_at AS valid_from, lead(stated_at) OVER (PARTITION BY crime_id ORDER BY stated_at) AS valid_to
  FROM changes
)"""

BUILD_OUTCOME_HISTORY_SQL = OUTCOME_HISTORY_CTE + "\nSELECT *, valid_to IS NULL AS is_current FROM history"

RESOLUTION_BY_AGE_SQL = OUTCOME_HISTORY_CTE + """,
crimes AS (SELECT DISTINCT city, month, crime_id FROM kept WHERE crime_id <> ''),
aged AS (
  SELECT c.*, age, CAST(CAST(month || '-01' AS DATE) + to_months(CAST(age AS INTEGER)) AS TIMESTAMP) AS instant
  FROM crimes c, range(1, 7) ages(age)
)
SELECT city, month, CAST(age AS BIGINT) AS age_months, count(*) AS crimes, count(h.crime_id) AS resolved,
       CAST((count(h.crime_id) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS resolved_pct
FROM aged a LEFT JOIN history h ON h.crime_id = a.crime_id AND h.outcome_status <> 'Under investigation'
  AND h.valid_from <= a.instant AND (h.valid_to IS NULL OR h.valid_to > a.instant)
WHERE a.instant <= (SELECT max(recorded_at) FROM outcome_updates)
GROUP BY city, month, age"""
