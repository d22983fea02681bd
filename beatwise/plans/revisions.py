"""Figures that change after they were published: late incidents, revised counts and withdrawn fetches."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import month_index
from beatwise.functions.fingerprint import row_fingerprint
from beatwise.plans.ingest import INGEST_INCIDENTS_SQL, KEPT_INCIDENTS_CTE, KEY, kept_from_raw, load_kept_incidents, run_ingest, typed_columns
from beatwise.plans.maintenance import MERGE_CUTOFF
from beatwise.plans.marts import default_unsolved
from beatwise.plans.monthly import finished, step
from beatwise.plans.outcomes import APPLY_OUTCOME_UPDATES_SQL, apply_updates, crime_or_row, keyless_row
from beatwise.plans.quality import distinct_messages
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_incidents, read_outcome_updates, stored, write_parquet


def expected_totals(kept: DataFrame) -> DataFrame:
    """Each city's reported incidents per month, and how many to expect once late ones have arrived.

    Older months tell by what factor the number known after d - 1 months grows
    in the d-th. A month's number is multiplied by the factors of the months that it
    still has ahead. All but the first count works on one row per city, month
    and fetch.
    """
    counts = stored(kept.groupBy("city", "month", "fetch_month").agg(F.count(F.lit(1)).alias("n")), "fetch-counts")
    first, last = (counts.agg(f("fetch_month")).scalar() for f in (F.min, F.max))
    known = counts.filter((F.col("month") >= first) & (F.col("month") <= last)).withColumn("last", last).select(
        "city", "month", "n", F.greatest(F.lit(0), month_index(F.col("fetch_month")) - month_index(F.col("month"))).alias("delay"),
        (month_index(F.col("last")) - month_index(F.col("month"))).alias("months_observed"))
    growth = known.filter("months_observed > 0").select("n", "delay", F.explode(F.sequence(F.lit(1).cast("long"), "months_observed")).alias("d")).groupBy("d").agg(
        F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")).otherwise(0)).alias("then"),
        F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")).otherwise(0)).alias("before"))
    factor = F.when(F.col("before") > 0, F.col("then") / F.col("before")).otherwise(F.lit(1.0))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("d", factor.alias("factor"))))).scalar()
    reported = known.groupBy("city", "month", "months_observed").agg(F.sum("n").alias("reported")).withColumn("_factors", factors)
    ahead = F.filter("_factors", lambda f: f["d"] > F.col("months_observed"))
    return reported.select("city", "month", "months_observed", "reported",
                           (F.col("reported") * F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"])).alias("expected"))


def known_outcomes(landed: DataFrame, messages: DataFrame) -> DataFrame:
    """The incident table that landed rows and messages give, with ``_match`` for :func:`revised_figures`.

    Rows without an id get their fingerprint before they are first shuffled,
    so that no later step needs the columns that only tell such rows apart.
    """
    kept = kept_from_raw(landed.withColumn("_row", keyless_row(typed_columns())), "_row")
    return apply_updates(kept.withColumn("_match", crime_or_row(F.col("_row"))), messages, "_match")


def revised_figures(before: DataFrame, after: DataFrame, match: str | None = None) -> DataFrame:
    """Why the unsolved count of each city, category and month differs between two states of the incident table.

    Rows of both states meet by their key, rows without an id by all their
    values, in one shuffle of fingerprints. Every row of the earlier state must
    have a partner in the later one, as when rows were only added or replaced.
    ``match`` names a column that holds :func:`beatwise.plans.outcomes.crime_or_row`
    in both states already.
    """
    own = F.col(match) if match else crime_or_row(keyless_row(schemas.INCIDENT_COLUMNS))
    partner = row_fingerprint([own, "fetch_month", "city"])
    state = F.struct("category", "month", default_unsolved().alias("unsolved"))
    rows = [df.select("city", partner.alias("_partner"), state.alias("_state"), F.lit(later).alias("_later"))
            for df, later in ((before, False), (after, True))]
    partners = rows[0].unionByName(rows[1]).groupBy("city", "_partner").agg(
        F.max(F.when(~F.col("_later"), F.col("_state"))).alias("b"), F.max(F.when(F.col("_later"), F.col("_state"))).alias("a"))
    was, now = F.coalesce("b.unsolved", F.lit(False)), F.coalesce("a.unsolved", F.lit(False))
    new = F.col("b").isNull()
    stayed = F.col("b.category").eqNullSafe(F.col("a.category")) & F.col("b.month").eqNullSafe(F.col("a.month")) & ~new
    never = F.lit(False)
    # What a row adds to the group it was in, and to the one it is in now.
    left = {"unsolved_before": was, "added": never, "solved": stayed & was & ~now, "reopened": stayed & ~was & now,
            "moved_in": never, "moved_out": ~stayed & was, "unsolved_after": never}
    entered = dict.fromkeys(left, never) | {"added": new & now, "moved_in": ~new & ~stayed & now, "unsolved_after": now}
    part = lambda side, counts: F.struct(F.col(f"{side}.category").alias("category"), F.col(f"{side}.month").alias("month"),
                                         *[c.cast("long").alias(name) for name, c in counts.items()])
    parts = partners.select("city", F.inline(F.array_compact(F.array(
        F.when(F.col("b").isNotNull(), part("b", left)), F.when(F.col("a").isNotNull(), part("a", entered))))))
    columns = ["unsolved_before", "added", "solved", "reopened", "moved_in", "moved_out", "unsolved_after"]
    return parts.groupBy("city", "category", "month").agg(*[F.sum(c).alias(c) for c in columns])


# --- withdrawing a fetch --------------------------------------------------------------------

def month_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each month of a table that was written by month."""
    months = spark.read.schema(schemas.INCIDENTS).parquet(table).select("month").distinct().collect()
    return {row.month: os.path.join(table, f"month={row.month}") for row in months}


def publish_months(spark: SparkSession, view: str, months: dict[str, str]) -> None:
    """Point a catalog view at the folders of all months at once."""
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.INCIDENTS)
    parts = [f"SELECT {empty} WHERE false"]
    for month, folder in sorted(months.items()):
        columns = ", ".join(f"'{month}' AS month" if c == "month" else c for c in schemas.INCIDENTS.names)
        parts.append(f"SELECT {columns} FROM parquet.`{folder}`")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS " + " UNION ALL ".join(parts))


def withdraw_fetch(spark: SparkSession, view: str, months: dict[str, str], landed: DataFrame, faulty: Column, run: str) -> dict[str, str]:
    """Take faulty rows out of the stored incidents, put back those that they had replaced, and return each month's folder.

    ``months`` has the folders that ``view`` shows so far, ``landed`` all rows
    ever landed, and ``faulty`` tells the faulty ones of either by ``city``,
    ``loaded_at`` and other columns that landing leaves as they are. The rows
    taken out are kept in ``run``/withdrawn. Months that lose and regain no
    row keep their files; the others are written anew, and the view changes to all
    of them in one statement. Started again with the same arguments after a
    stop, it goes on after the last finished step.
    """
    faulty = F.coalesce(faulty, F.lit(False))
    read = lambda path: spark.read.schema(schemas.INCIDENTS).parquet(path)
    table = spark.createDataFrame([], schemas.INCIDENTS)
    for month, folder in sorted(months.items()):
        table = table.unionByName(read(folder).withColumn("month", F.lit(month)))
    withdrawn = step(spark, run, "withdrawn", lambda to: write_parquet(table.filter(faulty), to))
    keys = read(withdrawn).filter("crime_id <> ''").select(*KEY).distinct()
    restored = step(spark, run, "restored", lambda to: write_parquet(kept_from_raw(landed.filter(~faulty).join(keys, KEY, "left_semi")), to))
    changed = [row.month for row in read(withdrawn).select("month").unionAll(read(restored).select("month")).distinct().collect()]
    rest = table.filter(F.col("month").isin(changed) & ~faulty).unionByName(read(restored))
    written = step(spark, run, "months", lambda to: write_parquet(rest, to, partition_by=["month"], sort_by=["city", "crime_id"]))
    after = {month: folder for month, folder in months.items() if month not in changed}
    # A month that lost all its rows has no folder any more.
    after |= {month: folder for month in changed if finished(spark, folder := os.path.join(written, f"month={month}"))}
    publish_months(spark, view, after)
    return after


# --- (spark, data_dir) entry points -------------------------------------------------

def estimate_late_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and expected final incidents of each city and month."""
    return expected_totals(load_kept_incidents(spark, data_dir))


def explain_revised_figures(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = MERGE_CUTOFF) -> DataFrame:
    """Why unsolved counts changed between what was known at the cut-off and what is known now."""
    raw, messages = read_incidents(spark, data_dir), distinct_messages(read_outcome_updates(spark, data_dir))
    until = F.lit(cutoff).cast("timestamp_ntz")
    before = known_outcomes(raw.filter(F.col("loaded_at") < until), messages.filter(F.col("recorded_at") < until))
    return revised_figures(before, known_outcomes(raw, messages), "_match")


def withdraw_faulty_fetch(spark: SparkSession, data_dir: str, city: str = "Aldmere", start: datetime.datetime = datetime.datetime(2024, 9, 1),
                          end: datetime.datetime = datetime.datetime(2024, 10, 1)) -> DataFrame:
    """The stored incidents after one city's fetch of September 2024 was withdrawn."""
    run = new_location(os.path.join(checkpoint_dir(spark), "beatwise"), "withdrawal")
    months = month_folders(spark, run_ingest(spark, data_dir, run)["table"])
    loaded = F.col("loaded_at")
    faulty = (F.col("city") == city) & (loaded >= F.lit(start).cast("timestamp_ntz")) & (loaded < F.lit(end).cast("timestamp_ntz"))
    publish_months(spark, "stored_incidents", months)
    withdraw_fetch(spark, "stored_incidents", months, read_incidents(spark, data_dir), faulty, run)
    return spark.table("stored_incidents").select(*schemas.INCIDENT_COLUMNS)


# --- DuckDB statements -----------------------------------------------------------------

ESTIMATE_LATE_INCIDENTS_SQL = KEPT_INCIDENTS_CTE + """,
numbered AS (
  SELECT city, month, CAST(month[1:4] AS BIGINT) * 12 + CAST(month[6:7] AS BIGINT) AS m,
         CAST(fetch_month[1:4] AS BIGINT) * 12 + CAST(fetch_month[6:7] AS BIGINT) AS f
  FROM kept
),
known AS (
  SELECT city, month, greatest(f - m, 0) AS delay, (SELECT max(f) FROM numbered) - m AS observed
  FROM numbered WHERE m BETWEEN (SELECT min(f) FROM numbered) AND (SELECT max(f) FROM numbered)
),
factors AS (
  SELECT d, coalesce(count(*) FILTER (WHERE delay <= d) / nullif(count(*) FILTER (WHERE delay <= d - 1), 0), 1) AS factor
  FROM known JOIN range(1, 1200) months(d) ON observed >= d GROUP BY d
),
reported AS (SELECT city, month, observed, count(*) AS reported FROM known GROUP BY ALL)
SELECT city, month, observed AS months_observed, reported, CAST(reported * coalesce(product(factor), 1) AS DOUBLE) AS expected
FROM reported LEFT JOIN factors ON d > observed GROUP BY city, month, observed, reported"""

_BEFORE_SQL = (APPLY_OUTCOME_UPDATES_SQL
               .replace("FROM incidents", "FROM (SELECT * FROM incidents WHERE loaded_at < TIMESTAMP '2024-11-01')")
               .replace("FROM outcome_updates", "FROM (SELECT * FROM outcome_updates WHERE recorded_at < TIMESTAMP '2024-11-01')"))
_STATE_SQL = """
SELECT city, category, month, outcome_status IS NULL OR outcome_status = 'Under investigation' AS unsolved,
       CASE WHEN crime_id <> '' THEN CAST((crime_id, fetch_month, city) AS VARCHAR) ELSE CAST(s AS VARCHAR) END AS key"""

EXPLAIN_REVISED_FIGURES_SQL = f"""
WITH b AS ({_STATE_SQL} FROM ({_BEFORE_SQL}) s), a AS ({_STATE_SQL} FROM ({APPLY_OUTCOME_UPDATES_SQL}) s),
pairs AS (
  SELECT b.city AS b_city, b.category AS b_category, b.month AS b_month, coalesce(b.unsolved, false) AS was, b.key IS NULL AS new,
         a.city, a.category, a.month, a.unsolved AS now,
         b.key IS NOT NULL AND b.category IS NOT DISTINCT FROM a.category AND b.month = a.month AS stayed
  FROM a LEFT JOIN b ON a.key = b.key
),
parts AS (
  SELECT b_city AS city, b_category AS category, b_month AS month, was AS unsolved_before, false AS added, stayed AND was AND NOT now AS solved,
         stayed AND NOT was AND now AS reopened, false AS moved_in, NOT stayed AND was AS moved_out, false AS unsolved_after
  FROM pairs WHERE NOT new
  UNION ALL
  SELECT city, category, month, false, new AND now, false, false, NOT new AND NOT stayed AND now, false, now FROM pairs
)
SELECT city, category, month, count(*) FILTER (WHERE unsolved_before) AS unsolved_before,
       count(*) FILTER (WHERE added) AS added, count(*) FILTER (WHERE solved) AS solved,
       count(*) FILTER (WHERE reopened) AS reopened, count(*) FILTER (WHERE moved_in) AS moved_in,
       count(*) FILTER (WHERE moved_out) AS moved_out, count(*) FILTER (WHERE unsolved_after) AS unsolved_after
FROM parts GROUP BY city, category, month"""

WITHDRAW_FAULTY_FETCH_SQL = INGEST_INCIDENTS_SQL.replace("FROM incidents", """FROM (
    SELECT * FROM incidents
    WHERE NOT coalesce(city = 'Aldmere' AND loaded_at >= TIMESTAMP '2024-09-01' AND loaded_at < TIMESTAMP '2024-10-01', false))""")
