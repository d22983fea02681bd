"""The monthly run, from a new fetch to the published summaries, safe to stop and start again at any point.

Each step reads what the steps before it stored and writes a folder of its own
in the run's folder. A folder gets its final name only when it is complete, so a
run that is started again goes on after the last finished step. The summaries
are published together when all else is done; until then readers see those of
the run before.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.checks import constraint_report, enforce, read_row_rules
from beatwise.plans import maintenance, marts
from beatwise.plans.ingest import kept_from_raw, quarantined_rows
from beatwise.plans.outcomes import APPLY_OUTCOME_UPDATES_SQL, apply_updates, unmatched_messages
from beatwise.plans.quality import distinct_messages
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_incidents, read_outcome_updates, write_parquet

BEFORE_MONTH = "2024-07"


def finished(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def step(spark: SparkSession, run: str, name: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a folder unless an earlier start of this run has finished it, and return its path."""
    final = os.path.join(run, name)
    if not finished(spark, final):
        unfinished = new_location(run, f"_unfinished-{name}")
        write(unfinished)
        maintenance.commit_folder(spark, unfinished, final)
    return final


def monthly_update(spark: SparkSession, table: DataFrame, fetch: DataFrame, messages: DataFrame, run: str,
                   before_month: str = BEFORE_MONTH, rules: str | None = None, landed: bool = False) -> dict[str, str]:
    """Bring the stored incident table up to date and publish its summaries; returns the path of every result.

    ``table`` is the live table so far, ``fetch`` the landed rows of the new
    fetch, ``messages`` all outcome messages. In this order: invalid rows of
    the fetch go to ``quarantine`` with their reason, the others are merged into
    the table by key, outcomes are taken from each crime's latest message,
    messages about no incident go to ``unmatched``, rows of months before
    ``before_month`` to ``archive`` and the rest to ``live``.

    ``run`` is the folder of this run: started again with the same folder it
    goes on where it stopped, and changes nothing once it is complete. ``rules``
    names a file of row rules; if the fetch violates one that is marked to stop
    a load, the run ends before it writes anything. With ``landed``, ``table``
    holds the landed rows of earlier fetches, from which the live table is yet to be made.
    """
    if rules:
        conditions, stopping = read_row_rules(spark, rules)
        if stopping:
            enforce(constraint_report(fetch, {name: conditions[name] for name in stopping}), stopping)
    read = lambda name: spark.read.parquet(paths[name])
    paths = {"quarantine": step(spark, run, "quarantine", lambda to: write_parquet(quarantined_rows(fetch), to))}
    merged = maintenance.merge_landed(table, fetch) if landed else maintenance.merge_batch(table, kept_from_raw(fetch))
    paths["merged"] = step(spark, run, "merged", lambda to: write_parquet(merged, to))
    # Copies of a message have the same update_id and crime, and the latest of equal messages is the same one: only those reported need be told apart.
    paths["unmatched"] = step(spark, run, "unmatched", lambda to: write_parquet(distinct_messages(unmatched_messages(read("merged"), messages)), to))
    paths["updated"] = step(spark, run, "updated", lambda to: write_parquet(apply_updates(read("merged"), messages), to))
    old = F.coalesce(F.col("month") < before_month, F.lit(False))
    paths["archive"] = step(spark, run, "archive", lambda to: write_parquet(read("updated").filter(old), to))
    paths["live"] = step(spark, run, "live", lambda to: write_parquet(read("updated").filter(~old), to))
    summaries = step(spark, run, "summaries", lambda to: marts.write_summaries(read("live").select(*schemas.INCIDENT_COLUMNS), to))
    paths |= marts.summary_paths(summaries)
    for name in maintenance.SUMMARY_VIEWS:
        maintenance.publish_view(spark, name, paths[name])
    return paths


def run_monthly_update(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = maintenance.MERGE_CUTOFF,
                       run: str | None = None) -> DataFrame:
    """The published city, category and month summary after a whole run: rows loaded from ``cutoff`` on are the new fetch."""
    raw = read_incidents(spark, data_dir)
    fresh = F.coalesce(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    run = run or new_location(os.path.join(checkpoint_dir(spark), "beatwise"), "monthly-update")
    monthly_update(spark, raw.filter(~fresh), raw.filter(fresh), read_outcome_updates(spark, data_dir), run, landed=True)
    return spark.table("city_category_month")


RUN_MONTHLY_UPDATE_SQL = f"""
SELECT city, category, month, crime_count, unsolved_count,
       CAST({marts.percent_sql('unsolved_count', 'crime_count')} AS DECIMAL(4,1)) AS unsolved_pct
FROM (
  SELECT city, category, month, CAST(count(*) AS BIGINT) AS crime_count,
         CAST(count(*) FILTER (WHERE outcome_status IS NULL OR outcome_status = 'Under investigation') AS BIGINT) AS unsolved_count
  FROM ({APPLY_OUTCOME_UPDATES_SQL}) WHERE month >= '{BEFORE_MONTH}' GROUP BY city, category, month
)"""
