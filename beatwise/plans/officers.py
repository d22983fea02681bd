"""Officer table jobs: the supervisor hierarchy, lookups, streaks and clean-up."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.dates import month_start, parse_day_month_year
from beatwise.functions.text import split_items
from beatwise.operators.changes import fill_defaults
from beatwise.operators.checks import read_table_rules, with_broken_rule
from beatwise.operators.hierarchy import UNKNOWN_PARENT, hierarchy_levels, nearest_above, outside_hierarchy, subtree_totals
from beatwise.operators.patterns import label_bands
from beatwise.plans.history import BUILD_OUTCOME_HISTORY_SQL, build_outcome_history
from beatwise.plans.marts import default_unsolved
from beatwise.plans.quality import distinct_messages
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_officers, read_outcome_updates, stored, write_parquet

# Column defaults of the officer table, used when a row is added without them.
OFFICER_DEFAULTS = {
    "first_name": "Unknown",
    "last_name": "Unknown",
    "rank_title": "Constable",
    "is_active": True,
}


#: The stored officer table: the landed columns and when a row was loaded.
OFFICER_TABLE = T.StructType([*schemas.OFFICERS.fields, T.StructField("created_at", T.TimestampNTZType())])
#: Rules of the officer table, in the order in which a row is tested. A file with such a list can take their place.
OFFICER_RULES = [
    {"rule": "email_not_null", "violated_when": "email IS NULL"},
    {"rule": "salary_positive", "violated_when": "salary <= 0"},
    {"rule": "supervisor_exists", "column": "supervisor_id", "exists_in": "officer_id"},
    {"rule": "email_unique", "unique": "email"},
]
LOAD_TIME = datetime.datetime(2024, 12, 1)


def run_officer_load(officers: DataFrame, table: str, output_root: str, load_time: datetime.datetime,
                     rules: str | None = None, append_to_stored: bool = False) -> dict[str, str]:
    """Append the officers that keep all rules to the stored table, and write the others apart, each with its rule.

    Columns that ``officers`` lacks take their defaults, ``created_at`` that of
    ``load_time``; nulls stay null. ``rules`` names a JSON file with an ordered
    list of rules (see :func:`beatwise.operators.checks.with_broken_rule`);
    a broken one with ``stops_load`` true ends the load before anything is
    stored. With ``append_to_stored`` rows already in ``table`` count for
    references and uniqueness; without it the table must not exist yet.
    """
    spark = officers.sparkSession
    chosen = read_table_rules(spark, rules) if rules else OFFICER_RULES
    present = spark.read.schema(OFFICER_TABLE).parquet(table) if append_to_stored else None
    filled = fill_defaults(officers, OFFICER_TABLE.fields, OFFICER_DEFAULTS | {"created_at": load_time})
    checked = stored(with_broken_rule(filled, chosen, "officer_id", present), "officers-checked")
    stopping = [r["rule"] for r in chosen if r.get("stops_load")]
    broken = checked.filter(F.col("broken_rule").isin(stopping)).groupBy("broken_rule").count().collect() if stopping else []
    if broken:
        raise ValueError("load rejected by rules: " + ", ".join(f"{r['broken_rule']}={r['count']}" for r in broken))
    aside = checked.filter("broken_rule is not null").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    paths = {"table": table, "set_aside": write_parquet(aside, new_location(output_root, "officers-set-aside"))}
    write_parquet(checked.filter("broken_rule is null").drop("broken_rule"), table, mode="append" if append_to_stored else "errorifexists")
    return paths


def officer_levels(officers: DataFrame) -> DataFrame:
    return hierarchy_levels(officers, "officer_id", "supervisor_id")


def outside_officer_hierarchy(officers: DataFrame) -> DataFrame:
    """Officers that :func:`officer_levels` leaves out, with the place where their chain of supervisors breaks."""
    found = outside_hierarchy(officers, "officer_id", "supervisor_id")
    cause = F.when(F.col("cause") == UNKNOWN_PARENT, "unknown_supervisor").otherwise(F.col("cause"))
    return found.select("officer_id", cause.alias("cause"), "broken_at", "links")


def team_caseload(officers: DataFrame, updates: DataFrame) -> DataFrame:
    """Team size and messages recorded by each reachable officer and everyone below them."""
    levels = officer_levels(officers)
    own = (distinct_messages(updates).filter(F.col("officer_id").isNotNull())
           .groupBy("officer_id").agg(F.count(F.lit(1)).alias("messages")))
    totals = subtree_totals(levels, officers, "officer_id", "supervisor_id", own, "messages")
    return totals.select("officer_id", "team_size", "own_messages", "team_messages")


def out_earning_supervisor(officers: DataFrame) -> DataFrame:
    o = officers.alias("o")
    s = officers.alias("s")
    joined = o.join(s, (F.col("o.supervisor_id") == F.col("s.officer_id"))
                    & (F.col("o.salary") > F.col("s.salary")), "inner")
    return joined.select(F.col("o.officer_id").alias("officer_id"), F.col("o.salary").alias("salary"),
                         F.col("o.supervisor_id").alias("supervisor_id"),
                         F.col("s.salary").alias("supervisor_salary"))


def supervisor_lookup(officers: DataFrame) -> DataFrame:
    o = officers.alias("o")
    s = officers.alias("s")
    joined = o.join(s, F.col("o.supervisor_id") == F.col("s.officer_id"), "left")
    return joined.select(F.col("o.officer_id").alias("officer_id"), F.col("o.first_name").alias("first_name"),
                         F.col("o.last_name").alias("last_name"), F.col("o.supervisor_id").alias("supervisor_id"),
                         F.col("s.first_name").alias("supervisor_first_name"),
                         F.col("s.last_name").alias("supervisor_last_name"),
                         F.col("s.rank_title").alias("supervisor_rank"))


def activity_streaks(events: DataFrame, by: str, ts: str, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar days with activity, at least ``min_days`` long.

    Days are de-duplicated first, so the window per ``by`` value holds at most
    one row per day however busy that value is; a run is the group of days
    whose date minus its position is constant.
    """
    days = events.filter(F.col(by).isNotNull()).select(by, F.to_date(ts).alias("day")).distinct()
    w = Window.partitionBy(by).orderBy("day")
    runs = days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w)))
    streaks = runs.groupBy(by, "_run").agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                                           F.count(F.lit(1)).alias("streak_days"))
    return streaks.filter(F.col("streak_days") >= min_days).select(by, "streak_start", "streak_end", "streak_days")


def split_multivalued(df: DataFrame, key: str, column: str, sep: str, item_name: str) -> DataFrame:
    """One row per trimmed, non-empty item of a delimited cell, with its 1-based position.

    Pure per-row array work: no shuffle.
    """
    items = F.filter(F.transform(split_items(F.col(column), sep), lambda x: F.trim(x)), lambda x: x != "")
    exploded = df.select(key, F.posexplode(items).alias("_pos", item_name))
    return exploded.select(key, (F.col("_pos") + 1).cast("long").alias("position"), item_name)


def extract_dimension(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Distinct (key, attribute) pairs, flagging keys seen with more than one attribute value."""
    pairs = df.select(key, attribute).distinct()
    values = F.count(F.lit(1)).over(Window.partitionBy(key))
    return pairs.select(key, attribute, (values > 1).alias("conflicting"))


def keep_lowest_per_value(df: DataFrame, column: str, id_column: str, keep: list[str]) -> DataFrame:
    """One row per ``column`` value (nulls form one group): the row with the lowest id."""
    picked = df.groupBy(column).agg(F.min_by(F.struct(id_column, *keep), F.col(id_column)).alias("_row"))
    return picked.select(F.col(f"_row.{id_column}").alias(id_column), column,
                         *[F.col(f"_row.{c}").alias(c) for c in keep])


def unknown_officer_rows(officers: DataFrame, updates: DataFrame) -> DataFrame:
    """Placeholder rows for officer ids the outcome feed uses but the officer table lacks."""
    used = updates.select("officer_id").filter(F.col("officer_id").isNotNull()).distinct()
    new_ids = used.join(officers.select("officer_id"), on="officer_id", how="left_anti")
    columns = []
    for field in officers.schema.fields:
        if field.name == "officer_id":
            columns.append(F.col("officer_id"))
        elif field.name in OFFICER_DEFAULTS:
            columns.append(F.lit(OFFICER_DEFAULTS[field.name]).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return new_ids.select(*columns)


def append_unknown_officers(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Append placeholders to the stored officer table at ``table``; its files stay as they are."""
    read = spark.read.schema(schemas.OFFICERS)
    # Stored first, so that the table is not read while it grows.
    placeholders = stored(unknown_officer_rows(read.parquet(table), updates), "unknown-officers")
    write_parquet(placeholders, table, mode="append")
    return read.parquet(table)


def outcome_latency(updates: DataFrame) -> DataFrame:
    """Per officer: messages with a valid outcome date, and the median, least and most days
    from the first day of the incident's month to that outcome date.

    Replayed copies of a message count once; messages with no officer, or
    whose date text is not a valid ``DD/MM/YYYY`` date, are left out. The
    median is exact: Spark's percentile keeps one counter per distinct day
    value, so an officer with a third of all messages still needs only as
    much memory as there are distinct delays (a few thousand at most), and
    the counters are merged partially in every task before the shuffle.
    """
    dated = (distinct_messages(updates).filter(F.col("officer_id").isNotNull())
             .select("officer_id",
                     F.datediff(parse_day_month_year(F.col("outcome_date")), month_start(F.col("month")))
                     .alias("delay_days"))
             .filter(F.col("delay_days").isNotNull()))
    return dated.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.median("delay_days").cast("double").alias("median_days"),
        F.min("delay_days").cast("long").alias("min_days"),
        F.max("delay_days").cast("long").alias("max_days"))


def force_workload(officers: DataFrame, updates: DataFrame) -> DataFrame:
    """Per force and recording month: messages, officers who recorded any, active
    officers on the force, and messages per active officer.

    Replayed copies count once. Messages are reduced to one row per officer
    and month before they meet the officer table, and the active headcount is
    one row per force, so no join sees raw messages. Messages whose officer is
    missing from the officer table (or have none) fall in a null force, so the
    forces' totals add up to all messages.
    """
    per_officer = (distinct_messages(updates)
                   .groupBy("officer_id", F.date_format("recorded_at", "yyyy-MM").alias("recorded_month"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    roster = officers.select("officer_id", "force_code")
    with_force = per_officer.join(roster, on="officer_id", how="left")
    per_force = with_force.groupBy("force_code", "recorded_month").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count_distinct("officer_id").alias("recording_officers"))
    active = (officers.filter(F.col("is_active")).groupBy("force_code")
              .agg(F.count(F.lit(1)).alias("active_officers")))
    joined = per_force.join(active, per_force["force_code"].eqNullSafe(active["force_code"]), "left")
    return joined.select(
        per_force["force_code"], "recorded_month", "messages", "recording_officers",
        F.coalesce(F.col("active_officers"), F.lit(0)).cast("long").alias("active_officers"),
        (F.col("messages") / F.col("active_officers")).alias("messages_per_active_officer"))


#: Salary thresholds and the band above each; the lowest band has no threshold.
PAY_BANDS, LOWEST_BAND = {50_000: "Senior", 30_000: "Mid"}, "Junior"


def pay_bands(officers: DataFrame, bands: dict[float, str], lowest: str) -> DataFrame:
    """Headcount, ranks and pay of each force by salary band, for any thresholds in any order.

    An officer is in the band of the highest threshold that the salary exceeds;
    without a salary, in the lowest. Pay is null where no officer of a band has a salary.
    """
    band = label_bands(F.col("salary"), sorted(bands.items(), reverse=True), lowest)
    total = F.sum("salary")
    return officers.groupBy("force_code", band.alias("band")).agg(
        F.count(F.lit(1)).alias("officers"), F.count_distinct("rank_title").alias("ranks"), total.alias("total_salary"),
        F.try_divide(total.cast("double"), F.count("salary")).alias("avg_salary"), F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))


def reassigned_cases(history: DataFrame, messages: DataFrame, officers: DataFrame) -> DataFrame:
    """Open cases whose officer no longer serves, with the nearest serving supervisor above that officer.

    A case's officer is the one of its latest message that names any. The new
    officer and the links to them are null where the chain of supervisors ends,
    breaks or runs in a cycle before it reaches a serving officer.
    """
    open_cases = history.filter(F.col("is_current") & default_unsolved()).select("crime_id")
    latest = messages.filter("officer_id is not null").groupBy("crime_id").agg(F.max(F.struct("recorded_at", "update_id", "officer_id")).alias("_m"))
    serving = officers.filter("is_active").select("officer_id")
    cases = open_cases.join(latest, "crime_id").select("crime_id", F.col("_m.officer_id").alias("officer_id")).join(serving, "officer_id", "left_anti")
    successors = nearest_above(officers, "officer_id", "supervisor_id", serving)
    return cases.join(successors, "officer_id", "left").select(
        "crime_id", F.col("officer_id").alias("old_officer_id"), F.col("above").alias("new_officer_id"), "links")


def run_case_reassignment(history: DataFrame, messages: DataFrame, officers: DataFrame, output_root: str) -> dict[str, str]:
    """Write all reassigned cases, and a report of those per old officer that no serving officer can take, to fresh folders."""
    table = write_parquet(reassigned_cases(history, messages, officers), new_location(output_root, "reassigned-cases"))
    left = history.sparkSession.read.parquet(table).filter("new_officer_id is null").groupBy("old_officer_id").agg(F.count(F.lit(1)).alias("cases"))
    return {"cases": table, "without_successor": write_parquet(left, new_location(output_root, "cases-without-successor"))}


# --- (spark, data_dir) entry points -------------------------------------------------

def force_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and pay of each force by salary band."""
    return pay_bands(read_officers(spark, data_dir), PAY_BANDS, LOWEST_BAND)


def reassign_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases of officers who no longer serve, handed to the nearest serving supervisor."""
    paths = run_case_reassignment(build_outcome_history(spark, data_dir), read_outcome_updates(spark, data_dir), read_officers(spark, data_dir),
                                  os.path.join(checkpoint_dir(spark), "beatwise"))
    return spark.read.parquet(paths["cases"])


def officer_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of each officer reachable from the top of a force (level one)."""
    return officer_levels(read_officers(spark, data_dir))


def load_officer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers loaded into an empty table, and those set aside with the first rule that they break."""
    root = os.path.join(checkpoint_dir(spark), "beatwise")
    paths = run_officer_load(read_officers(spark, data_dir), new_location(root, "officers"), root, LOAD_TIME)
    return (spark.read.schema(OFFICER_TABLE).parquet(paths["table"]).withColumn("broken_rule", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(paths["set_aside"])))


def officers_outside_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers whom no chain of supervisors links to the top of a force, and where the chain breaks."""
    return outside_officer_hierarchy(read_officers(spark, data_dir))


def officer_team_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages recorded by each officer and everyone below them."""
    return team_caseload(read_officers(spark, data_dir), read_outcome_updates(spark, data_dir))


def officers_out_earning_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers paid more than their supervisor."""
    return out_earning_supervisor(read_officers(spark, data_dir))


def officer_supervisor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every officer with the name and rank of their supervisor."""
    return supervisor_lookup(read_officers(spark, data_dir))


def officer_recording_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive days on which an officer recorded messages."""
    return activity_streaks(read_outcome_updates(spark, data_dir), "officer_id", "recorded_at", 3)


def officer_specialisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed specialism of each officer."""
    return split_multivalued(read_officers(spark, data_dir), "officer_id", "specialisms", ";", "specialism")


def extract_force_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force code and name lookup from the officer table, flagging conflicting names."""
    return extract_dimension(read_officers(spark, data_dir), "force_code", "force_name")


def dedupe_officers_keep_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One officer per email, the lowest officer id."""
    return keep_lowest_per_value(read_officers(spark, data_dir), "email", "officer_id", ["last_name"])


def insert_unknown_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The officer table with placeholder rows appended for unknown ids in the feed."""
    table = write_parquet(read_officers(spark, data_dir), new_location(os.path.join(checkpoint_dir(spark), "beatwise"), "officers"))
    return append_unknown_officers(spark, table, read_outcome_updates(spark, data_dir))


def officer_outcome_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the incident month each officer's recorded outcomes are dated."""
    return outcome_latency(read_outcome_updates(spark, data_dir))


def force_officer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome messages per active officer, per force and month of recording."""
    return force_workload(read_officers(spark, data_dir), read_outcome_updates(spark, data_dir))


_DEDUP = "(SELECT DISTINCT ON (update_id) * FROM outcome_updates)"

OFFICER_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE h(officer_id, level) AS (
  SELECT officer_id, CAST(1 AS BIGINT) FROM officers WHERE supervisor_id IS NULL
  UNION ALL
  SELECT o.officer_id, h.level + 1 FROM officers o JOIN h ON o.supervisor_id = h.officer_id
)
SELECT officer_id, level FROM h"""

LOAD_OFFICER_TABLE_SQL = """
WITH early AS (
  SELECT *, CASE WHEN email IS NULL THEN 'email_not_null' WHEN salary <= 0 THEN 'salary_positive'
                 WHEN supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT officer_id FROM officers) THEN 'supervisor_exists' END AS early_rule
  FROM officers
),
checked AS (
  SELECT * EXCLUDE early_rule,
         CASE WHEN early_rule IS NULL AND officer_id > min(officer_id) OVER (PARTITION BY email, early_rule) THEN 'email_unique'
              ELSE early_rule END AS broken_rule
  FROM early
)
SELECT * EXCLUDE broken_rule, CASE WHEN broken_rule IS NULL THEN TIMESTAMP '2024-12-01' END AS created_at, broken_rule FROM checked"""

OFFICERS_OUTSIDE_HIERARCHY_SQL = """
WITH RECURSIVE climb AS (
  SELECT officer_id, supervisor_id AS up, CAST(1 AS BIGINT) AS links, [officer_id] AS path FROM officers WHERE supervisor_id IS NOT NULL
  UNION ALL
  SELECT c.officer_id, o.supervisor_id, c.links + 1, list_append(c.path, o.officer_id)
  FROM climb c JOIN officers o ON o.officer_id = c.up
  WHERE o.supervisor_id IS NOT NULL AND NOT list_contains(c.path, o.officer_id)
),
furthest AS (SELECT * FROM climb QUALIFY row_number() OVER (PARTITION BY officer_id ORDER BY links DESC) = 1)
SELECT officer_id, 'unknown_supervisor' AS cause, up AS broken_at, links
FROM furthest WHERE up NOT IN (SELECT officer_id FROM officers)
UNION ALL
SELECT officer_id, 'cycle', list_min(path[list_position(path, up):]), CAST(list_position(path, up) - 1 AS BIGINT)
FROM furthest WHERE list_contains(path, up)"""

OFFICER_TEAM_CASELOAD_SQL = f"""
WITH RECURSIVE h(officer_id) AS (
  SELECT officer_id FROM officers WHERE supervisor_id IS NULL
  UNION ALL
  SELECT o.officer_id FROM officers o JOIN h ON o.supervisor_id = h.officer_id
),
c(ancestor, officer_id) AS (
  SELECT officer_id, officer_id FROM h
  UNION ALL
  SELECT c.ancestor, o.officer_id FROM c JOIN officers o ON o.supervisor_id = c.officer_id
),
own AS (SELECT officer_id, count(*) AS n FROM {_DEDUP} WHERE officer_id IS NOT NULL GROUP BY officer_id)
SELECT c.ancestor AS officer_id, CAST(count(*) AS BIGINT) AS team_size,
       CAST(coalesce(max(CASE WHEN c.officer_id = c.ancestor THEN own.n END), 0) AS BIGINT) AS own_messages,
       CAST(coalesce(sum(own.n), 0) AS BIGINT) AS team_messages
FROM c LEFT JOIN own ON own.officer_id = c.officer_id
GROUP BY c.ancestor"""

OFFICERS_OUT_EARNING_SUPERVISOR_SQL = """
SELECT o.officer_id, o.salary, o.supervisor_id, s.salary AS supervisor_salary
FROM officers o JOIN officers s ON o.supervisor_id = s.officer_id WHERE o.salary > s.salary"""

OFFICER_SUPERVISOR_LOOKUP_SQL = """
SELECT o.officer_id, o.first_name, o.last_name, o.supervisor_id, s.first_name AS supervisor_first_name,
       s.last_name AS supervisor_last_name, s.rank_title AS supervisor_rank
FROM officers o LEFT JOIN officers s ON o.supervisor_id = s.officer_id"""

OFFICER_RECORDING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT officer_id, CAST(recorded_at AS DATE) AS day FROM outcome_updates WHERE officer_id IS NOT NULL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY officer_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT officer_id, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS BIGINT) AS streak_days
FROM r GROUP BY officer_id, grp HAVING count(*) >= 3"""

OFFICER_SPECIALISMS_SQL = """
WITH s AS (SELECT officer_id, unnest(string_split(specialisms, ';')) AS item,
                  generate_subscripts(string_split(specialisms, ';'), 1) AS pos
           FROM officers WHERE specialisms IS NOT NULL),
t AS (SELECT officer_id, trim(item, ' ') AS specialism, pos FROM s)
SELECT officer_id, CAST(row_number() OVER (PARTITION BY officer_id ORDER BY pos) AS BIGINT) AS position, specialism
FROM t WHERE specialism <> ''"""

EXTRACT_FORCE_DIMENSION_SQL = """
WITH p AS (SELECT DISTINCT force_code, force_name FROM officers)
SELECT force_code, force_name, count(*) OVER (PARTITION BY force_code) > 1 AS conflicting FROM p"""

DEDUPE_OFFICERS_KEEP_LOWEST_SQL = """
SELECT min(officer_id) AS officer_id, email, arg_min(last_name, officer_id) AS last_name FROM officers GROUP BY email"""

INSERT_UNKNOWN_OFFICERS_SQL = """
SELECT * FROM officers
UNION ALL
SELECT DISTINCT u.officer_id, CAST(NULL AS BIGINT), 'Unknown', 'Unknown', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), 'Constable', CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS DATE), true
FROM outcome_updates u
WHERE u.officer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM officers o WHERE o.officer_id = u.officer_id)"""

OFFICER_OUTCOME_LATENCY_SQL = f"""
WITH d AS (SELECT officer_id,
                  date_diff('day', CAST(try_strptime(month || '-01', '%Y-%m-%d') AS DATE),
                            CASE WHEN regexp_full_match(outcome_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                 THEN CAST(try_strptime(outcome_date, '%d/%m/%Y') AS DATE) END) AS delay_days
           FROM {_DEDUP} WHERE officer_id IS NOT NULL)
SELECT officer_id, CAST(count(*) AS BIGINT) AS messages, CAST(median(delay_days) AS DOUBLE) AS median_days,
       CAST(min(delay_days) AS BIGINT) AS min_days, CAST(max(delay_days) AS BIGINT) AS max_days
FROM d WHERE delay_days IS NOT NULL GROUP BY officer_id"""

FORCE_OFFICER_WORKLOAD_SQL = f"""
WITH p AS (SELECT officer_id, strftime(recorded_at, '%Y-%m') AS recorded_month, count(*) AS n
           FROM {_DEDUP} GROUP BY officer_id, recorded_month),
w AS (SELECT o.force_code, p.recorded_month, CAST(sum(p.n) AS BIGINT) AS messages,
             CAST(count(DISTINCT p.officer_id) AS BIGINT) AS recording_officers
      FROM p LEFT JOIN officers o ON p.officer_id = o.officer_id
      GROUP BY o.force_code, p.recorded_month),
a AS (SELECT force_code, count(*) AS active_officers FROM officers WHERE is_active GROUP BY force_code)
SELECT w.force_code, w.recorded_month, w.messages, w.recording_officers,
       CAST(coalesce(a.active_officers, 0) AS BIGINT) AS active_officers,
       CAST(w.messages AS DOUBLE) / a.active_officers AS messages_per_active_officer
FROM w LEFT JOIN a ON w.force_code IS NOT DISTINCT FROM a.force_code"""

FORCE_PAY_BANDS_SQL = """
SELECT force_code, CASE WHEN salary > 50000 THEN 'Senior' WHEN salary > 30000 THEN 'Mid' ELSE 'Junior' END AS band,
       count(*) AS officers, count(DISTINCT rank_title) AS ranks, CAST(sum(salary) AS DECIMAL(20, 2)) AS total_salary,
       CAST(sum(salary) AS DOUBLE) / count(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM officers GROUP BY force_code, band"""

REASSIGN_OPEN_CASES_SQL = f"""
WITH RECURSIVE history AS ({BUILD_OUTCOME_HISTORY_SQL}),
serving AS (SELECT DISTINCT officer_id FROM officers WHERE is_active AND officer_id IS NOT NULL),
edges AS (
  SELECT officer_id, CASE WHEN count(supervisor_id) = count(*) THEN min(supervisor_id) END AS up
  FROM officers WHERE officer_id IS NOT NULL GROUP BY officer_id
),
chain AS (
  SELECT officer_id AS old, up, 1 AS links, [officer_id] AS path FROM edges WHERE officer_id NOT IN (FROM serving)
  UNION ALL
  SELECT old, e.up, links + 1, list_append(path, e.officer_id) FROM chain c JOIN edges e ON e.officer_id = c.up
  WHERE c.up NOT IN (FROM serving) AND NOT list_contains(path, c.up)
),
successors AS (SELECT * FROM chain WHERE up IN (FROM serving)),
cases AS (
  SELECT crime_id, arg_max(officer_id, (recorded_at, update_id)) AS officer_id FROM outcome_updates WHERE officer_id IS NOT NULL GROUP BY crime_id
)
SELECT crime_id, officer_id AS old_officer_id, s.up AS new_officer_id, CAST(s.links AS BIGINT) AS links
FROM history JOIN cases USING (crime_id) LEFT JOIN successors s ON s.old = officer_id
WHERE valid_to IS NULL AND (outcome_status IS NULL OR outcome_status = 'Under investigation') AND officer_id NOT IN (FROM serving)"""
