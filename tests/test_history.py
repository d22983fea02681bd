"""Outcome periods and reports as of a past date. Rows that are not read from tables are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from beatwise.plans import history
from beatwise.sources import schemas
from tests.compare import assert_matches

CASES = [
    ("build_outcome_history", history.build_outcome_history, history.BUILD_OUTCOME_HISTORY_SQL),
    ("resolution_by_age", history.resolution_by_age, history.RESOLUTION_BY_AGE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(request, spark, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, data_dir), data_dir, sql)


def day(n, hour=0):
    return datetime.datetime(2024, 6, 1, hour) + datetime.timedelta(days=n)


def incident(spark, *rows):
    empty = dict.fromkeys(schemas.INCIDENT_COLUMNS)
    return spark.createDataFrame(
        [empty | {"crime_id": c, "city": "x", "month": m, "fetch_month": m, "outcome_status": s, "loaded_at": at} for c, m, s, at in rows],
        schemas.RAW_INCIDENTS)


def message(spark, *rows):
    return spark.createDataFrame([(i, c, "x", "2024-05", s, None, None, at) for i, c, s, at in rows], schemas.OUTCOME_UPDATES)


def test_ties_withdrawals_and_copies(spark):
    raw = incident(spark, ("a", "2024-05", "Under investigation", day(0)), ("a", "2024-05", "Charged", day(5)), ("b", "2024-05", None, day(1)),
                   ("", "2024-05", "No id", day(1)), ("bad", "2024-13", "Invalid", day(1)))
    messages = message(spark, (1, "a", "Fined", day(2)), (2, "a", "Cautioned", day(2)), (2, "a", "Cautioned", day(2)), (3, "a", "Cautioned", day(3)),
                       (9, "a", "Not this one", day(5)), (4, "a", None, day(7)), (5, "a", None, day(8)), (6, "b", None, day(2)), (7, "unknown", "Charged", day(2)),
                       (8, "bad", "Charged", day(2)))
    statements = history.outcome_statements(raw, messages)
    periods = sorted(map(tuple, history.status_periods(statements).collect()), key=str)
    assert periods == sorted([
        ("a", "Under investigation", day(0), day(2), False), ("a", "Cautioned", day(2), day(5), False),
        ("a", "Charged", day(5), day(7), False), ("a", None, day(7), None, True), ("b", None, day(1), None, True)], key=str)
    assert {(r.crime_id, r.stated_at) for r in statements.filter("differing").collect()} == {("a", day(2)), ("a", day(5))}
    shuffled = history.status_periods(history.outcome_statements(raw.orderBy(F.rand(1)), messages.orderBy(F.rand(2))))
    assert sorted(map(tuple, shuffled.collect()), key=str) == periods


def test_periods_end_exactly(spark):
    kept = incident(spark, ("a", "2024-05", None, day(0)), ("b", "2024-05", None, day(0)), ("c", "2024-05", None, day(0)))
    july = datetime.datetime(2024, 7, 1)
    periods = spark.createDataFrame(
        [("a", "Charged", day(0), july, False), ("a", None, july, None, True), ("b", "Charged", july, None, True)],
        "crime_id string, outcome_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    rows = history.resolved_at_ages(kept, periods, july).collect()
    # One crime is resolved up to the first of July, another from then on; August is not known yet.
    assert sorted(map(tuple, rows)) == [("x", "2024-05", 1, 3, 1, 33.3), ("x", "2024-05", 2, 3, 1, 33.3)]
