"""Data-quality checks over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_day_month_year
from beatwise.functions.validation import DECIMAL_PATTERN, YEAR_MONTH_PATTERN
from beatwise.operators.checks import (
    constraint_report, enforce, key_violations, null_profile, orphans, predicate_violations, read_row_rules, shared_values,
)
from beatwise.plans.ingest import KEPT_INCIDENTS_CTE, load_kept_incidents
from beatwise.sources import schemas
from beatwise.sources.tables import read_incidents, read_officers, read_outcome_updates

INCIDENT_KEY = ["crime_id", "fetch_month", "city"]

# The incident rule set: each row rule is a SQL condition that is true for a
# violating row. Kept as data so rules can be added or dropped by configuration.
INCIDENT_ROW_RULES = {
    "category_not_null": "category IS NULL",
    "month_format": f"NOT (fetch_month RLIKE r'{YEAR_MONTH_PATTERN}' AND month RLIKE r'{YEAR_MONTH_PATTERN}')",
    "coordinates_numeric": (f"(latitude <> '' AND NOT latitude RLIKE r'{DECIMAL_PATTERN}')"
                            f" OR (longitude <> '' AND NOT longitude RLIKE r'{DECIMAL_PATTERN}')"),
    "asb_no_outcome": "category = 'anti-social-behaviour' AND outcome_status IS NOT NULL",
}
INCIDENT_KEY_RULES = {"key_unique": INCIDENT_KEY}


def distinct_messages(updates: DataFrame) -> DataFrame:
    """Outcome messages with replayed copies (same update_id) counted once."""
    return updates.dropDuplicates(["update_id"])


def check_incident_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident key values that repeat or have a null part, with their row counts."""
    return key_violations(read_incidents(spark, data_dir), INCIDENT_KEY)


def check_update_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome messages about a crime id that no incident row carries."""
    messages = distinct_messages(read_outcome_updates(spark, data_dir))
    return orphans(messages, read_incidents(spark, data_dir), "crime_id", "crime_id").select("update_id", "crime_id")


def check_supervisor_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers whose supervisor id points at no officer."""
    officers = read_officers(spark, data_dir)
    return orphans(officers, officers, "supervisor_id", "officer_id").select("officer_id", "supervisor_id")


def incident_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per incident column."""
    return null_profile(read_incidents(spark, data_dir), schemas.INCIDENT_COLUMNS)


def check_officer_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers violating salary > 0 (a null salary passes)."""
    officers = read_officers(spark, data_dir)
    return predicate_violations(officers, F.col("salary") > 0).select("officer_id", "salary")


def incident_constraint_report(spark: SparkSession, data_dir: str, rules: str | None = None) -> DataFrame:
    """Violations per named incident rule over every landed row.

    ``rules`` names a file of row rules that takes the place of
    INCIDENT_ROW_RULES (see :func:`beatwise.operators.checks.read_row_rules`);
    a violated one that is marked to stop a load raises an error.
    """
    conditions, stopping = read_row_rules(spark, rules) if rules else (INCIDENT_ROW_RULES, [])
    report = constraint_report(read_incidents(spark, data_dir), conditions, INCIDENT_KEY_RULES)
    return enforce(report, stopping) if stopping else report


def check_outcome_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose date text is present but not a real DD/MM/YYYY date."""
    messages = distinct_messages(read_outcome_updates(spark, data_dir))
    bad = F.col("outcome_date").isNotNull() & parse_day_month_year(F.col("outcome_date")).isNull()
    return messages.filter(bad).select("update_id", "outcome_date")


def officer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers whose email is shared with another officer, with the holder count."""
    return shared_values(read_officers(spark, data_dir), "email").select("officer_id", "email", "shared_by")


def not_in(df: DataFrame, column: str, values: DataFrame, values_column: str) -> DataFrame:
    """Rows whose ``column`` is NOT IN the ``values_column`` set, with SQL null semantics.

    A null in the set makes every comparison unknown, so no row qualifies. That
    is tested first with a pushed-down null filter (row groups without nulls
    are skipped), then the rest is a plain hash anti join instead of the
    null-aware nested-loop plan SQL's NOT IN would get.
    """
    if not values.filter(F.col(values_column).isNull()).isEmpty():
        return df.limit(0)
    candidates = values.select(F.col(values_column).alias("_value"))
    return df.filter(F.col(column).isNotNull()).join(
        candidates, F.col(column) == F.col("_value"), "left_anti")


def incidents_without_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed incidents whose crime id is not among the outcome feed's crime ids."""
    kept = load_kept_incidents(spark, data_dir).filter(F.col("crime_id") != "")
    updates = read_outcome_updates(spark, data_dir)
    return not_in(kept, "crime_id", updates, "crime_id").select("crime_id", "fetch_month", "city")


_DEDUP = "(SELECT DISTINCT ON (update_id) * FROM outcome_updates)"

CHECK_INCIDENT_KEY_SQL = """
SELECT crime_id, fetch_month, city, CAST(count(*) AS BIGINT) AS row_count FROM incidents
GROUP BY crime_id, fetch_month, city
HAVING count(*) > 1 OR crime_id IS NULL OR fetch_month IS NULL OR city IS NULL"""

CHECK_UPDATE_ORPHANS_SQL = f"""
SELECT update_id, crime_id FROM {_DEDUP} u
WHERE crime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM incidents i WHERE i.crime_id = u.crime_id)"""

CHECK_SUPERVISOR_REFERENCE_SQL = """
SELECT officer_id, supervisor_id FROM officers o
WHERE supervisor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM officers s WHERE s.officer_id = o.supervisor_id)"""

INCIDENT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM incidents"
    for c in schemas.INCIDENT_COLUMNS)

CHECK_OFFICER_SALARY_SQL = "SELECT officer_id, salary FROM officers WHERE NOT (salary > 0)"

INCIDENT_CONSTRAINT_REPORT_SQL = """
WITH k AS (SELECT count(*) AS n FROM incidents GROUP BY crime_id, fetch_month, city)
SELECT 'category_not_null' AS rule, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM incidents
UNION ALL SELECT 'month_format', CAST(count(*) FILTER (WHERE NOT (regexp_full_match(fetch_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'))) AS BIGINT) FROM incidents
UNION ALL SELECT 'coordinates_numeric', CAST(count(*) FILTER (WHERE
    (latitude <> '' AND NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (longitude <> '' AND NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS BIGINT) FROM incidents
UNION ALL SELECT 'asb_no_outcome', CAST(count(*) FILTER (WHERE category = 'anti-social-behaviour'
    AND outcome_status IS NOT NULL) AS BIGINT) FROM incidents
UNION ALL SELECT 'key_unique', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM k"""

CHECK_OUTCOME_DATES_SQL = f"""
SELECT update_id, outcome_date FROM {_DEDUP}
WHERE outcome_date IS NOT NULL AND (NOT regexp_full_match(outcome_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      OR try_strptime(outcome_date, '%d/%m/%Y') IS NULL)"""

OFFICER_EMAIL_DUPLICATES_SQL = """
SELECT officer_id, email, CAST(count(*) OVER (PARTITION BY email) AS BIGINT) AS shared_by FROM officers
WHERE email IS NOT NULL QUALIFY count(*) OVER (PARTITION BY email) > 1"""

INCIDENTS_WITHOUT_UPDATES_SQL = KEPT_INCIDENTS_CTE + """
SELECT crime_id, fetch_month, city FROM kept
WHERE crime_id <> '' AND crime_id NOT IN (SELECT crime_id FROM outcome_updates)"""
