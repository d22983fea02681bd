"""Table upkeep jobs: DuckDB statements where the result is fixed, laws elsewhere."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from beatwise.plans import maintenance
from beatwise.plans.ingest import load_kept_incidents
from beatwise.sources import schemas
from beatwise.sources.tables import read_incidents
from tests.compare import assert_matches

CASES = [
    ("expire_stale_investigations", maintenance.expire_stale_investigations,
     maintenance.EXPIRE_STALE_INVESTIGATIONS_SQL),
    ("delete_out_of_window_incidents", maintenance.delete_out_of_window_incidents,
     maintenance.DELETE_OUT_OF_WINDOW_INCIDENTS_SQL),
    ("archive_old_months", maintenance.archive_old_months, maintenance.ARCHIVE_OLD_MONTHS_SQL),
    ("append_trend_snapshot", maintenance.append_trend_snapshot, maintenance.APPEND_TREND_SNAPSHOT_SQL),
    ("export_restore_incidents", maintenance.export_restore_incidents, maintenance.EXPORT_RESTORE_INCIDENTS_SQL),
    ("add_outcome_date_column", maintenance.add_outcome_date_column, maintenance.ADD_OUTCOME_DATE_COLUMN_SQL),
    ("merge_monthly_fetch", maintenance.merge_monthly_fetch, maintenance.MERGE_MONTHLY_FETCH_SQL),
    ("refresh_marts", maintenance.refresh_marts, maintenance.REFRESH_MARTS_SQL),
    ("publish_report_suite", maintenance.publish_report_suite, maintenance.PUBLISH_REPORT_SUITE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


def test_export_restore_is_exact_on_odd_rows(spark, odd_dir):
    raw = read_incidents(spark, odd_dir)
    restored = maintenance.export_restore_incidents(spark, odd_dir)
    assert restored.schema == schemas.RAW_INCIDENTS
    assert restored.exceptAll(raw).count() == 0 and raw.exceptAll(restored).count() == 0


def test_serials_are_one_to_n(spark, sf001):
    serials = maintenance.assign_incident_serials(spark, sf001)
    n = load_kept_incidents(spark, sf001).count()
    stats = serials.agg(F.min("incident_serial"), F.max("incident_serial"),
                        F.count_distinct("incident_serial"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, n, n, n)
    # The numbering is a function of the data: a second run agrees row for row.
    again = maintenance.assign_incident_serials(spark, sf001)
    assert serials.exceptAll(again).count() == 0


def test_later_batch_continues_serials(spark):
    df = spark.createDataFrame([("a", "2024-05", "X", datetime.datetime(2024, 6, 1))] * 1,
                               "crime_id string, fetch_month string, city string, loaded_at timestamp_ntz")
    out = maintenance.incident_serials(df, start_after=41).first()
    assert out["incident_serial"] == 42


def test_merge_is_idempotent(spark, sf001):
    raw = read_incidents(spark, sf001)
    boundary = F.lit(maintenance.MERGE_CUTOFF).cast("timestamp_ntz")
    from beatwise.plans.ingest import kept_from_raw
    batch = kept_from_raw(raw.filter(F.col("loaded_at") >= boundary))
    once = maintenance.merge_monthly_fetch(spark, sf001)
    twice = maintenance.merge_batch(once, batch)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_append_twice_keeps_both_copies(spark, sf0001, scratch):
    from beatwise.plans import marts
    monthly = marts.monthly_trend(load_kept_incidents(spark, sf0001))
    history = os.path.join(scratch, "history")
    first = maintenance.append_snapshot(spark, monthly, history, datetime.date(2024, 12, 1)).count()
    second = maintenance.append_snapshot(spark, monthly, history, datetime.date(2024, 12, 1)).count()
    assert second == 2 * first


def test_archive_table_moves_and_empties_staging(spark, sf0001, scratch):
    kept = load_kept_incidents(spark, sf0001)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS upkeep LOCATION '{scratch}/warehouse'")
    kept.write.mode("overwrite").saveAsTable("upkeep.staging_incidents")
    out = maintenance.archive_table(spark, "upkeep.staging_incidents", os.path.join(scratch, "out"))
    archived = spark.read.parquet(out["archive"])
    live = spark.read.parquet(out["live"])
    assert archived.count() + live.count() == kept.count()
    assert archived.filter(F.col("month") >= "2024-07").count() == 0
    assert spark.table("upkeep.staging_incidents").count() == 0
    assert spark.table("upkeep.staging_incidents").schema == kept.schema


def test_stored_summaries_equal_direct_ones_on_odd_rows(spark, odd_dir, scratch):
    from beatwise.plans import marts
    kept = load_kept_incidents(spark, odd_dir)
    paths = marts.write_summaries(kept, scratch)
    direct = {"city_category_month": marts.city_category_month(kept),
              "monthly_trend": marts.monthly_trend(kept),
              "hotspots": marts.hotspots(kept)}
    for name, expected in direct.items():
        stored = spark.read.parquet(paths[name])
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in expected.schema], name
        assert stored.count() == expected.count() > 0, name
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0, name


def test_refreshed_summaries_are_visible_to_other_sessions(spark, sf001):
    refreshed = {r["mart"]: r["row_count"] for r in maintenance.refresh_marts(spark, sf001).collect()}
    other = spark.newSession()
    assert refreshed == {view: other.table(view).count() for view in maintenance.SUMMARY_VIEWS}
