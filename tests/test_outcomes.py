"""Outcome feed jobs against DuckDB statements, plus the hand-made calendar age cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from beatwise.functions.dates import calendar_age
from beatwise.plans import outcomes
from tests.compare import assert_matches

CASES = [
    ("outcome_weekday_profile", outcomes.outcome_weekday_profile, outcomes.OUTCOME_WEEKDAY_PROFILE_SQL),
    ("outcome_year_over_year", outcomes.outcome_year_over_year, outcomes.OUTCOME_YEAR_OVER_YEAR_SQL),
    ("crimes_with_repeated_updates", outcomes.crimes_with_repeated_updates, outcomes.CRIMES_WITH_REPEATED_UPDATES_SQL),
    ("parse_outcome_dates", outcomes.parse_outcome_dates, outcomes.PARSE_OUTCOME_DATES_SQL),
    ("outcome_delay_age", outcomes.outcome_delay_age, outcomes.OUTCOME_DELAY_AGE_SQL),
    ("apply_outcome_updates", outcomes.apply_outcome_updates, outcomes.APPLY_OUTCOME_UPDATES_SQL),
    ("outcome_status_transitions", outcomes.outcome_status_transitions, outcomes.OUTCOME_STATUS_TRANSITIONS_SQL),
]
ODD_CASES = [c for c in CASES if c[0] != "apply_outcome_updates"]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_duckdb_odd(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_calendar_age_cases(spark):
    d = datetime.date
    rows = [(d(2023, 1, 20), d(2023, 3, 10)), (d(2023, 3, 10), d(2023, 1, 20)), (d(2024, 1, 31), d(2024, 3, 1)),
            (d(2024, 5, 1), d(2024, 5, 1)), (d(2023, 12, 15), d(2024, 1, 14))]
    df = spark.createDataFrame(rows, "start date, end date")
    y, m, dd = calendar_age(F.col("end"), F.col("start"))
    got = [tuple(r) for r in df.select(y, m, dd).collect()]
    assert got == [(0, 1, 21), (0, -1, -21), (0, 1, 1), (0, 0, 0), (0, 0, 30)]


def test_apply_updates_is_idempotent(spark, sf001):
    from beatwise.plans.ingest import load_kept_incidents
    from beatwise.plans.quality import distinct_messages
    from beatwise.sources.tables import read_outcome_updates
    kept = load_kept_incidents(spark, sf001)
    messages = distinct_messages(read_outcome_updates(spark, sf001))
    once = outcomes.apply_updates(kept, messages)
    again = outcomes.apply_updates(once.drop("outcome_date", "outcome_recorded_at"), messages)
    assert once.count() == kept.count()
    assert again.drop("outcome_date", "outcome_recorded_at").exceptAll(
        once.drop("outcome_date", "outcome_recorded_at")).count() == 0


def test_copied_messages_are_reported_once(spark, sf0001, scratch, monkeypatch):
    from beatwise.plans.ingest import load_kept_incidents
    from beatwise.plans.quality import distinct_messages
    from beatwise.sources.tables import read_outcome_updates
    feed = read_outcome_updates(spark, sf0001)
    # Made up for the test: messages about an unknown crime and about none, and every message twice.
    other = feed.limit(1)
    feed = feed.unionAll(other.withColumns({"update_id": F.lit(-1).cast("long"), "crime_id": F.lit("unknown")})).unionAll(
        other.withColumns({"update_id": F.lit(-2).cast("long"), "crime_id": F.lit(None).cast("string")}))
    monkeypatch.setattr(outcomes, "read_outcome_updates", lambda *_: feed.unionAll(feed))
    given = []
    monkeypatch.setattr(outcomes, "distinct_messages", lambda rows: distinct_messages(given.append(rows) or rows))
    paths = outcomes.run_apply_outcome_updates(spark, sf0001, scratch)
    # Only the few messages to be reported go through the search for copies, not the whole feed.
    assert [rows.count() < feed.count() for rows in given] == [True]
    kept, messages = load_kept_incidents(spark, sf0001), distinct_messages(feed)
    expected = outcomes.apply_updates(kept, messages)
    found = spark.read.schema(expected.schema).parquet(paths["table"]).select(*expected.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    reported, unmatched = spark.read.parquet(paths["unmatched"]), outcomes.unmatched_messages(kept, messages)
    assert reported.count() == unmatched.count() and reported.exceptAll(unmatched).isEmpty()
    assert {-1, -2} <= {r.update_id for r in reported.collect()}
