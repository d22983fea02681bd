"""The monthly run: its result, stops at any step, and merges that leave other months alone."""

import json
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from beatwise.plans import maintenance, monthly
from beatwise.plans.ingest import kept_from_raw, load_kept_incidents
from beatwise.sources.tables import read_incidents, read_outcome_updates
from tests.compare import assert_matches


class Stopped(Exception):
    pass


def files(folder):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns for base, _, names in os.walk(folder) for name in names}


def test_matches_duckdb(spark, sf001):
    assert_matches(monthly.run_monthly_update(spark, sf001), sf001, monthly.RUN_MONTHLY_UPDATE_SQL)


def test_landed_rows_merge_in_one_shuffle(spark, odd_dir, sf0001):
    for folder in (odd_dir, sf0001):
        raw = read_incidents(spark, folder)
        fresh = F.coalesce(F.col("loaded_at") >= F.lit(maintenance.MERGE_CUTOFF).cast("timestamp_ntz"), F.lit(False))
        some = raw.limit(50)
        # The same rows again with coordinates written differently, and rows that come with both fetches.
        old = raw.filter(~fresh).unionAll(some.withColumn("latitude", F.concat("latitude", F.lit("0"))))
        new = raw.filter(fresh).unionAll(some).unionAll(some.withColumn("category", F.lit("other")))
        old, new = (spark.createDataFrame(rows.collect(), raw.schema) for rows in (old, new))
        merged = maintenance.merge_landed(old, new)
        expected = maintenance.merge_batch(kept_from_raw(old), kept_from_raw(new))
        assert merged.count() == expected.count() and merged.exceptAll(expected).isEmpty()
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_stopped_after_every_step(spark, sf0001, scratch, monkeypatch):
    expected = monthly.run_monthly_update(spark, sf0001, run=os.path.join(scratch, "whole")).collect()
    run, commit, stops = os.path.join(scratch, "stopped"), maintenance.commit_folder, 0

    def commit_and_stop(*args):
        commit(*args)
        raise Stopped

    monkeypatch.setattr(maintenance, "commit_folder", commit_and_stop)
    while True:
        try:
            found = monthly.run_monthly_update(spark, sf0001, run=run).collect()
            break
        except Stopped:
            stops += 1
    assert stops == 7 and sorted(found, key=str) == sorted(expected, key=str)
    for name in ("quarantine", "unmatched", "archive", "live"):
        one, other = (spark.read.parquet(os.path.join(scratch, r, name)) for r in ("whole", "stopped"))
        assert one.count() == other.count() and one.exceptAll(other).isEmpty()
    rows = sum(spark.read.parquet(os.path.join(run, name)).count() for name in ("archive", "live"))
    assert rows == load_kept_incidents(spark, sf0001).count()
    before = files(run)
    monthly.run_monthly_update(spark, sf0001, run=run)
    assert files(run) == before
    other = spark.newSession()
    assert other.table("city_category_month").agg(F.sum("crime_count")).first()[0] == spark.read.parquet(os.path.join(run, "live")).count()


def test_copied_messages_count_once(spark, sf0001, scratch, monkeypatch):
    raw, messages = read_incidents(spark, sf0001), read_outcome_updates(spark, sf0001)
    fresh, distinct, given = F.coalesce(F.col("loaded_at") >= F.lit(maintenance.MERGE_CUTOFF).cast("timestamp_ntz"), F.lit(False)), monthly.distinct_messages, []
    monkeypatch.setattr(monthly, "distinct_messages", lambda rows: distinct(given.append(rows) or rows))
    # Made up for the test: one message about an unknown crime, and one without an id.
    one = messages.limit(1)
    messages = messages.unionAll(one.withColumns({"update_id": F.lit(-1).cast("long"), "crime_id": F.lit("unknown")})).unionAll(one.withColumns({"update_id": F.lit(-2).cast("long"), "crime_id": F.lit(None).cast("string")}))
    once, twice = (monthly.monthly_update(spark, raw.filter(~fresh), raw.filter(fresh), feed, os.path.join(scratch, name), landed=True)
                   for name, feed in (("once", distinct(messages)), ("twice", messages.unionAll(messages))))
    for name in ("unmatched", "updated"):
        one, other = (spark.read.parquet(paths[name]) for paths in (once, twice))
        assert one.count() == other.count() and one.exceptAll(other).isEmpty()
    reported = spark.read.parquet(twice["unmatched"])
    assert {-1, -2} <= {r.update_id for r in reported.collect()} and reported.count() == distinct(reported).count()
    # Only the few messages to be reported go through the search for copies, not the whole feed.
    assert [rows.count() for rows in given][-1] < messages.count()


def test_broken_rule_stops_before_any_change(spark, sf0001, scratch):
    rules, run = os.path.join(scratch, "rules.json"), os.path.join(scratch, "run")
    with open(rules, "w") as file:
        file.write(json.dumps({"rule": "has_city", "violated_when": "city IS NOT NULL", "stops_load": True}))
    raw = read_incidents(spark, sf0001)
    with pytest.raises(ValueError, match="has_city"):
        monthly.monthly_update(spark, kept_from_raw(raw), raw, read_outcome_updates(spark, sf0001), run, rules=rules)
    assert not os.path.exists(run)


def test_merge_replaces_only_touched_months(spark, sf0001):
    kept = load_kept_incidents(spark, sf0001)
    table = maintenance.own_table(spark, kept, "merged", partition_by=["month"])
    folder = os.path.dirname(os.path.dirname(urlparse(spark.table(table).inputFiles()[0]).path))
    keyed = kept.filter("crime_id <> ''")
    # One crime moves from May to July and gets a new outcome; a new one comes to July.
    moved = keyed.filter("month = '2024-05'").orderBy("crime_id").limit(1).withColumns({"month": F.lit("2024-07"), "outcome_status": F.lit("Charged")})
    batch = spark.createDataFrame(moved.unionByName(moved.withColumn("crime_id", F.lit("new"))).collect(), kept.schema)
    before = files(folder)
    assert maintenance.merge_into_months(spark, table, batch) == ["2024-05", "2024-07"]
    after = files(folder)
    same = lambda found: {p: t for p, t in found.items() if "month=" in p and "month=2024-05" not in p and "month=2024-07" not in p}
    assert same(after) == same(before) and len(same(before)) > 2
    expected = maintenance.merge_batch(kept, batch)
    found = spark.table(table).select(*kept.columns)
    assert found.count() == expected.count() == kept.count() + 1 and found.exceptAll(expected).isEmpty()
    # The last row of a month leaves it empty.
    only = maintenance.own_table(spark, kept.join(moved.select("crime_id"), "crime_id", "left_semi").select(*kept.columns), "single", partition_by=["month"])
    maintenance.merge_into_months(spark, only, batch)
    assert {r.month for r in spark.table(only).collect()} == {"2024-07"}
