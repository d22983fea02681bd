"""Streaming jobs: final results against DuckDB, and independence from arrival order and restarts."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from beatwise.plans.ingest import kept_from_raw, quarantined_rows
from beatwise.sources import schemas
from beatwise.sources.tables import read_incidents
from beatwise.streaming import jobs
from tests.compare import assert_matches

CASES = [
    ("stream_fetch_counts", jobs.stream_fetch_counts, jobs.STREAM_FETCH_COUNTS_SQL),
    ("stream_outcome_latest", jobs.stream_outcome_latest, jobs.STREAM_OUTCOME_LATEST_SQL),
    ("stream_daily_outcome_counts", jobs.stream_daily_outcome_counts, jobs.STREAM_DAILY_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_odd(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def _landing_files(spark, data_dir, scratch, parts=6):
    """Split the landed incidents into several files in random row order."""
    staged = os.path.join(scratch, "split")
    read_incidents(spark, data_dir).repartition(parts, F.rand(7)).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def test_ingest_stream_equals_batch_across_restarts(spark, odd_dir, scratch):
    files = _landing_files(spark, odd_dir, scratch)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint, table, quarantine = (os.path.join(scratch, n) for n in ("ckpt", "table", "quarantine"))
    # Land the files newest-name first, in two runs, so later copies can arrive before earlier ones.
    for chunk in (files[::-1][:3], files[::-1][3:]):
        for f in chunk:
            shutil.copy(f, landing)
        jobs.run_incident_ingest(spark, landing, checkpoint, table, quarantine, max_files_per_trigger=1)
    streamed = jobs.read_ingested(spark, table)
    raw = read_incidents(spark, odd_dir)
    batch = kept_from_raw(raw)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    quarantined = spark.read.schema(quarantined_rows(raw).schema).parquet(quarantine)
    assert quarantined.exceptAll(quarantined_rows(raw)).count() == 0
    assert quarantined.count() == quarantined_rows(raw).count()


def test_fetch_counts_resume_without_double_counting(spark, sf001, scratch):
    files = _landing_files(spark, sf001, scratch, parts=4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    for f in files[:2]:
        shutil.copy(f, landing)
    src = jobs.stream_source(spark, landing, schemas.RAW_INCIDENTS, max_files_per_trigger=1)
    jobs.run_to_sink(jobs.fetch_counts_stream(src), checkpoint, sink)
    # A second run with nothing new changes nothing; then the rest lands.
    jobs.run_to_sink(jobs.fetch_counts_stream(src), checkpoint, sink)
    for f in files[2:]:
        shutil.copy(f, landing)
    jobs.run_to_sink(jobs.fetch_counts_stream(src), checkpoint, sink)
    got = jobs.read_fetch_counts(spark, sink)
    expected = (read_incidents(spark, sf001).distinct().groupBy("city", "fetch_month")
                .agg(F.count(F.lit(1)).alias("incident_count")))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_continuous_ingest_quarantines_rows_that_land_late(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    raw = read_incidents(spark, odd_dir).limit(50).withColumn("month", F.lit("2024-05"))
    raw.write.parquet(landing)
    late = raw.limit(3).withColumn("month", F.lit("2024-5"))  # a month made invalid for the test
    queries = jobs.run_incident_ingest(
        spark, landing, *(os.path.join(scratch, n) for n in ("ckpt", "table", "quarantine")), available_now=False)
    try:
        for query in queries:
            query.processAllAvailable()
        late.write.mode("append").parquet(landing)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).filter("month = '2024-5'").count() == 3


def test_ingest_stream_keeps_no_state(spark, sf001, scratch):
    checkpoint, table, quarantine = (os.path.join(scratch, n) for n in ("ckpt", "table", "quarantine"))
    jobs.run_incident_ingest(spark, os.path.join(sf001, "incidents.parquet"), checkpoint, table, quarantine)
    assert not glob.glob(os.path.join(checkpoint, "*", "state"))
