"""Table upkeep jobs: serial ids, updates, deletes, upserts, archiving,
export and restore, schema change, summary refresh and report publishing.

Every job that stores data writes to a fresh location and publishes it only
after the write succeeds; nothing overwrites a location that is being read.
Scratch and snapshot output of the ``(spark, data_dir)`` entry points goes
under the session's checkpoint folder (``spark.checkpoint.dir``), the shared
folder a cluster names for such data.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.fingerprint import row_fingerprint
from beatwise.operators.changes import assign_serials, delete_where, replace_by_key, split_where, update_where
from beatwise.plans import marts, reports
from beatwise.plans.ingest import KEY, KEPT_INCIDENTS_CTE, kept_from_raw, load_kept_incidents, row_digest, typed, valid_rows
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location, read_incidents, stored, write_parquet

UNDER_INVESTIGATION = "Under investigation"
STATUS_UNAVAILABLE = "Status update unavailable"


def _scratch(spark: SparkSession, prefix: str) -> str:
    return new_location(os.path.join(checkpoint_dir(spark), "beatwise"), prefix)


def _row_digest(df: DataFrame):
    return row_fingerprint(df.columns)


# --- DataFrame functions -------------------------------------------------------------

def incident_serials(kept: DataFrame, start_after: int = 0) -> DataFrame:
    """Serials ``start_after + 1 ..`` for kept rows; a later batch passes the largest serial used."""
    digest = _row_digest(kept)
    order = [F.col("crime_id"), F.col("fetch_month"), F.col("city"), F.col("loaded_at"), digest]
    numbered = assign_serials(kept, order, "incident_serial", start_after=start_after, bucket_key=digest)
    return numbered.select("incident_serial", "crime_id", "fetch_month", "city", "loaded_at")


def expire_stale(kept: DataFrame, before_month: str = "2024-07") -> DataFrame:
    stale = (F.col("outcome_status") == UNDER_INVESTIGATION) & (F.col("month") < before_month)
    return update_where(kept, stale, {"outcome_status": F.lit(STATUS_UNAVAILABLE)})


def delete_before_window(kept: DataFrame, window_start: str = "2024-05") -> DataFrame:
    return delete_where(kept, F.col("month") < window_start)


def archive_split(kept: DataFrame, before_month: str = "2024-07") -> DataFrame:
    return split_where(kept, F.col("month") < before_month, "destination", "archive", "live")


HISTORY_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType())] + [
    T.StructField("month", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("total_crimes", T.LongType()), T.StructField("crime_types", T.LongType()),
    T.StructField("unsolved", T.LongType())])


def snapshot_rows(monthly: DataFrame, snapshot_date: datetime.date) -> DataFrame:
    """Summary rows stamped with the snapshot date, in the history table's column order."""
    stamped = monthly.withColumn("snapshot_date", F.lit(snapshot_date))
    return stamped.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


def merge_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a validated, de-duplicated batch into the kept table by incident key."""
    keyed = F.coalesce(F.col("crime_id"), F.lit("")) != ""
    return replace_by_key(target, batch, KEY, keyed)


def merge_landed(landed: DataFrame, fetch: DataFrame) -> DataFrame:
    """What :func:`merge_batch` gives for the kept rows of ``landed`` and of ``fetch``, from the landed rows of both.

    Choosing the row to keep for each key and merging the two sides take one
    shuffle of the rows together, where one after the other they take two.
    """
    def prepared(rows: DataFrame, new: bool) -> DataFrame:
        valid = valid_rows(rows)
        # The digest is that of the row as it landed: the same number may be written in several ways.
        return typed(valid.withColumn("_digest", row_digest(valid)), "_digest").withColumn("_new", F.lit(new))

    rows = prepared(landed, False).unionAll(prepared(fetch, True))
    keyed = F.coalesce(F.col("crime_id"), F.lit("")) != ""
    match = F.when(keyed, row_fingerprint(KEY)).otherwise(row_fingerprint(schemas.INCIDENT_COLUMNS))
    same = Window.partitionBy("_keyed", "_match")
    latest = same.orderBy(F.desc("_new"), F.col("loaded_at").desc_nulls_last(), F.desc("_digest"))
    ranked = (rows.withColumn("_keyed", keyed).withColumn("_match", match)
              .withColumn("_previous", F.lag(F.struct("_new", "_digest")).over(latest)).withColumn("_all_new", F.min("_new").over(same)))
    # Of a key the latest new row stays, or else the latest old one; of rows without a key each different one, new ones only if no old one is like them.
    first = F.col("_previous").isNull()
    different = (F.col("_new") == F.col("_all_new")) & ~F.col("_previous").eqNullSafe(F.struct("_new", "_digest"))
    return ranked.filter(F.when(F.col("_keyed"), first).otherwise(different)).select(*schemas.INCIDENT_COLUMNS)


def touched_months(target: DataFrame, batch: DataFrame) -> list[str]:
    """Months of the batch, and months in which the target has a row that the batch replaces."""
    keyed = batch.filter("crime_id <> ''").select(*KEY).distinct()
    replaced = target.join(keyed, KEY, "left_semi").select("month")
    return sorted(r["month"] for r in batch.select("month").unionAll(replaced).distinct().collect())


# --- jobs that store data --------------------------------------------------------------

def append_snapshot(spark: SparkSession, monthly: DataFrame, history_path: str,
                    snapshot_date: datetime.date) -> DataFrame:
    """Append one stamped copy of the summary to the history folder; earlier files are untouched."""
    snapshot_rows(monthly, snapshot_date).write.mode("append").parquet(history_path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path)


def merge_into_months(spark: SparkSession, table: str, batch: DataFrame) -> list[str]:
    """Upsert a batch into a catalog table that is partitioned by month, and return the months that were replaced.

    Only those months are read in full, shuffled and written; the files of all
    others stay as they are. The merged months are stored before the first is
    replaced, so the table is never read while it changes, and merging the same
    batch again after a stop gives the same table. A month that loses all its
    rows is emptied.
    """
    target = spark.table(table)
    months = touched_months(target, batch)
    merged = stored(merge_batch(target.filter(F.col("month").isin(months)), batch.select(*target.columns)), "months-merged")
    for month in months:
        merged.filter(F.col("month") == month).drop("month").createOrReplaceTempView("merged_month")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (month = '{month}') SELECT * FROM merged_month")
    spark.catalog.dropTempView("merged_month")
    return months


EXPORT_OPTIONS = {
    "compression": "gzip",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def export_table(df: DataFrame, path: str) -> str:
    """Write a compressed JSON-lines export. Missing fields mean null; empty text stays empty."""
    df.write.mode("errorifexists").options(**EXPORT_OPTIONS).json(path)
    return path


def restore_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (never an inferred one)."""
    return (spark.read.schema(schema).option("timestampNTZFormat", EXPORT_OPTIONS["timestampNTZFormat"])
            .option("mode", "FAILFAST").json(path))


def own_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as a new catalog table of its own, in a database under the checkpoint folder, and return its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS beatwise LOCATION '{checkpoint_dir(spark)}/beatwise/warehouse'")
    table = f"beatwise.{name}_{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)
    return table


def archive_table(spark: SparkSession, staging_table: str, output_root: str,
                  before_month: str = "2024-07") -> dict[str, str]:
    """Move rows of months before the cut-off to an archive folder and the rest to a live folder.

    The archive is written first, then the live part, both to new folders;
    only after both succeed is the staging table emptied (its schema kept).
    """
    staged = spark.table(staging_table)
    labelled = archive_split(staged, before_month)
    archive = write_parquet(labelled.filter(F.col("destination") == "archive").drop("destination"),
                            new_location(output_root, "archive"))
    live = write_parquet(labelled.filter(F.col("destination") == "live").drop("destination"),
                         new_location(output_root, "live"))
    spark.sql(f"TRUNCATE TABLE {staging_table}")
    return {"archive": archive, "live": live}


def publish_view(spark: SparkSession, view: str, path: str) -> None:
    """Point a catalog view at a stored snapshot; every session on the catalog reads it."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


SUMMARY_VIEWS = {"city_category_month": "crime_count", "monthly_trend": "total_crimes", "hotspots": "incident_count"}


def refresh_summaries(spark: SparkSession, kept: DataFrame, snapshot_root: str) -> DataFrame:
    """Recompute the three summaries into a new snapshot and repoint their views together.

    Readers keep using the previous snapshot's views until all three writes
    have succeeded; the views are then replaced one after another. Returns
    one row per summary with its row count and incident total.
    """
    snapshot = new_location(snapshot_root, "snapshot")
    paths = marts.write_summaries(kept, snapshot)
    for view, path in paths.items():
        publish_view(spark, view, path)
    parts = [spark.read.parquet(paths[view]).agg(F.count(F.lit(1)).alias("row_count"),
                                                  F.coalesce(F.sum(col), F.lit(0)).alias("incident_total"))
             .select(F.lit(view).alias("mart"), "row_count", "incident_total")
             for view, col in SUMMARY_VIEWS.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("mart", F.col("row_count").cast("long"), F.col("incident_total").cast("long"))


def commit_folder(spark: SparkSession, staging: str, final: str) -> None:
    """Move a finished folder into place with one file-system rename."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(final)):
        raise OSError(f"could not move {staging} to {final}")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never one named by a caller or the data)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


# What the summaries and the reports read of the kept rows.
REPORTED_COLUMNS = ["city", "street_name", "category", "month", "outcome_status"]


def publish_reports(spark: SparkSession, kept: DataFrame, output_root: str,
                    kept_is_stored: bool = False) -> DataFrame:
    """Build the summaries, then write each of the fourteen reports to its own folder.

    Unless ``kept_is_stored`` says ``kept`` already reads a stored table, the
    columns that reports use are first written once to a working folder of this run, so the
    de-duplication behind them runs once rather than once per summary and
    per report that reads rows; the working copy is removed when every
    report is in place. Summaries are written (and read back) before any
    report runs. Each report is written to a staging folder and renamed into
    place only when its write has finished; a failed one leaves neither a partial
    folder nor the working copy behind. Returns one row per report with its row
    count.
    """
    run = new_location(output_root, "reports")
    own, counts = [], []
    try:
        if not kept_is_stored:
            own.append(os.path.join(run, "_kept"))
            kept = spark.read.parquet(write_parquet(kept.select(*REPORTED_COLUMNS), own[-1]))
        summaries = marts.write_summaries(kept, os.path.join(run, "_summaries"))
        inputs = {"kept": kept} | {name: spark.read.parquet(summaries[name]) for name in SUMMARY_VIEWS}
        for name, build in reports.REPORTS.items():
            own.append(os.path.join(run, f"_staging-{name}"))
            write_parquet(build(inputs[reports.REPORT_INPUTS[name]]), own[-1])
            commit_folder(spark, own.pop(), os.path.join(run, name))
            counts.append((name, os.path.join(run, name)))
    finally:
        for folder in own:
            _remove_own_folder(spark, folder)
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report"), F.col("row_count").cast("long"))
             for name, path in counts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- (spark, data_dir) entry points -------------------------------------------------

def assign_incident_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept incident row with a unique serial from 1 to n."""
    return incident_serials(load_kept_incidents(spark, data_dir))


def expire_stale_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept incidents with old open investigations set to 'Status update unavailable'."""
    return stored(expire_stale(load_kept_incidents(spark, data_dir)), "incidents-expired")


def delete_out_of_window_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept incidents without the months before the reporting window."""
    return stored(delete_before_window(load_kept_incidents(spark, data_dir)), "incidents-in-window")


def archive_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept incidents moved from a staging table to the archive or the live table, labelled with where they went."""
    staging = own_table(spark, load_kept_incidents(spark, data_dir), "staging")
    paths = archive_table(spark, staging, _scratch(spark, "archiving"))
    spark.sql(f"DROP TABLE {staging}")
    parts = [spark.read.schema(schemas.INCIDENTS).parquet(path).withColumn("destination", F.lit(name)) for name, path in paths.items()]
    return parts[0].unionByName(parts[1])


def append_trend_snapshot(spark: SparkSession, data_dir: str,
                          snapshot_date: datetime.date = datetime.date(2024, 12, 1)) -> DataFrame:
    """The trend history after appending one stamped snapshot to an empty history folder."""
    history = _scratch(spark, "trend-history")
    return append_snapshot(spark, marts.monthly_trend(load_kept_incidents(spark, data_dir)), history, snapshot_date)


def export_restore_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed incidents exported to compressed text and restored with the declared schema."""
    path = export_table(read_incidents(spark, data_dir), _scratch(spark, "incident-export"))
    return restore_table(spark, path, schemas.RAW_INCIDENTS)


def add_outcome_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored kept table after its schema got an outcome_date column, which is null in existing rows."""
    table = own_table(spark, load_kept_incidents(spark, data_dir), "incidents")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (outcome_date DATE)")
    return spark.table(table)


MERGE_CUTOFF = datetime.datetime(2024, 11, 1)


def merge_monthly_fetch(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = MERGE_CUTOFF) -> DataFrame:
    """The stored rows loaded before the cut-off, after the batch landed since then was merged into the months that it touches."""
    raw = read_incidents(spark, data_dir)
    # A row without a load time counts as an old one.
    fresh = F.coalesce(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    table = own_table(spark, kept_from_raw(raw.filter(~fresh)), "incidents", partition_by=["month"])
    merge_into_months(spark, table, stored(kept_from_raw(raw.filter(fresh)), "incidents-fetched"))
    return spark.table(table).select(*schemas.INCIDENT_COLUMNS)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three summaries into a new snapshot and report their sizes."""
    return refresh_summaries(spark, load_kept_incidents(spark, data_dir), _scratch(spark, "summaries"))


def publish_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summaries, write all fourteen reports and list their row counts."""
    return publish_reports(spark, load_kept_incidents(spark, data_dir), _scratch(spark, "published"))


# --- DuckDB statements -----------------------------------------------------------------

_COLS = ", ".join(schemas.INCIDENT_COLUMNS)

EXPIRE_STALE_INVESTIGATIONS_SQL = KEPT_INCIDENTS_CTE + """
SELECT crime_id, fetch_month, city, category, location_type, latitude, longitude, street_name,
       CASE WHEN outcome_status = 'Under investigation' AND month < '2024-07' THEN 'Status update unavailable'
            ELSE outcome_status END AS outcome_status, month, loaded_at, context
FROM kept"""

DELETE_OUT_OF_WINDOW_INCIDENTS_SQL = KEPT_INCIDENTS_CTE + """
SELECT * FROM kept WHERE NOT coalesce(month < '2024-05', false)"""

ARCHIVE_OLD_MONTHS_SQL = KEPT_INCIDENTS_CTE + """
SELECT *, CASE WHEN month < '2024-07' THEN 'archive' ELSE 'live' END AS destination FROM kept"""

APPEND_TREND_SNAPSHOT_SQL = marts.MONTHLY_TREND_CTE + """
SELECT DATE '2024-12-01' AS snapshot_date, month, city, total_crimes, crime_types, unsolved FROM monthly"""

EXPORT_RESTORE_INCIDENTS_SQL = f"SELECT {_COLS} FROM incidents"

ADD_OUTCOME_DATE_COLUMN_SQL = KEPT_INCIDENTS_CTE + "\nSELECT *, CAST(NULL AS DATE) AS outcome_date FROM kept"

MERGE_MONTHLY_FETCH_SQL = KEPT_INCIDENTS_CTE + "\nSELECT * FROM kept"

REFRESH_MARTS_SQL = marts.KEPT_INCIDENTS_CTE + """,
b AS (SELECT city, category, month, count(*) AS n FROM kept GROUP BY ALL),
m AS (SELECT month, city, count(*) AS n FROM kept GROUP BY ALL),
h AS (SELECT city, street_name, category, count(*) AS n FROM kept GROUP BY ALL HAVING count(*) >= 5
      ORDER BY n DESC, city ASC NULLS LAST, street_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 100)
SELECT 'city_category_month' AS mart, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(n) AS BIGINT) AS incident_total FROM b
UNION ALL SELECT 'monthly_trend', CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT) FROM m
UNION ALL SELECT 'hotspots', CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) AS BIGINT) FROM h"""

PUBLISH_REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({getattr(reports, name.upper() + '_SQL')})"
    for name in reports.REPORTS)
