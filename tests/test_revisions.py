"""Revised figures, withdrawn fetches, near repeats and reassigned cases. Rows that are not read from tables are made up for the tests."""

import datetime
import os
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from beatwise.operators.hierarchy import nearest_above
from beatwise.plans import explore, maintenance, near_repeats, officers, revisions
from beatwise.plans.ingest import kept_from_raw, load_kept_incidents, run_ingest
from beatwise.sources import schemas
from beatwise.sources.tables import read_incidents, read_officers
from tests.compare import assert_matches

CASES = [
    ("near_repeat_burglaries", near_repeats.near_repeat_burglaries, near_repeats.NEAR_REPEAT_BURGLARIES_SQL),
    ("estimate_late_incidents", revisions.estimate_late_incidents, revisions.ESTIMATE_LATE_INCIDENTS_SQL),
    ("explain_revised_figures", revisions.explain_revised_figures, revisions.EXPLAIN_REVISED_FIGURES_SQL),
    ("withdraw_faulty_fetch", revisions.withdraw_faulty_fetch, revisions.WITHDRAW_FAULTY_FETCH_SQL),
    ("force_pay_bands", officers.force_pay_bands, officers.FORCE_PAY_BANDS_SQL),
    ("reassign_open_cases", officers.reassign_open_cases, officers.REASSIGN_OPEN_CASES_SQL),
    ("city_unsolved_adjusted", explore.city_unsolved_adjusted, explore.CITY_UNSOLVED_ADJUSTED_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


# The odd copy has different rows of one key with the same load time. Any of them may be kept, so other jobs are held to their laws there.
@pytest.mark.parametrize("name,query,sql", [c for c in CASES if c[0] in ("estimate_late_incidents", "force_pay_bands", "reassign_open_cases")])
def test_odd_rows_match_duckdb(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_laws_on_odd_rows(spark, odd_dir):
    kept = load_kept_incidents(spark, odd_dir)
    near = near_repeats.near_repeat_burglaries(spark, odd_dir).groupBy("city").agg(F.sum("near_pairs").alias("n"), F.sum("expected_near").alias("e"))
    assert near.filter("abs(n - e) > 1e-6").isEmpty() and not near.isEmpty()
    revised = revisions.explain_revised_figures(spark, odd_dir)
    assert revised.filter("unsolved_after <> unsolved_before + added - solved + reopened + moved_in - moved_out").isEmpty() and not revised.isEmpty()
    adjusted = explore.city_unsolved_adjusted(spark, odd_dir).agg(F.sum("unsolved"), F.sum("expected_unsolved"), F.sum("total_crimes")).first()
    assert adjusted[0] == pytest.approx(adjusted[1]) and adjusted[2] == kept.count()
    faulty = F.expr("coalesce(city = 'Aldmere' and loaded_at >= '2024-09-01' and loaded_at < '2024-10-01', false)")
    expected = kept_from_raw(read_incidents(spark, odd_dir).filter(~faulty))
    found = revisions.withdraw_faulty_fetch(spark, odd_dir)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def incidents(spark, rows):
    return spark.createDataFrame([dict.fromkeys(schemas.INCIDENT_COLUMNS) | {"city": "x"} | row for row in rows], schemas.INCIDENTS)


def test_near_repeats_by_hand(spark):
    # Two at one place, one 111 metres north of them, one across the date line from a fifth.
    place = [("a", 0.0, 10.0, "2024-05"), ("b", 0.0, 10.0, "2024-05"), ("c", 0.001, 10.0, "2024-07"), ("d", 0.0, 179.9999, "2024-05"), ("e", 0.0, -179.9999, "2024-06")]
    kept = incidents(spark, [{"crime_id": i, "latitude": lat, "longitude": lon, "month": m, "fetch_month": m, "category": "burglary"} for i, lat, lon, m in place])
    found = {r.months_apart: (r.pairs, r.near_pairs) for r in near_repeats.near_repeats(kept, "burglary", 200.0).collect()}
    assert found == {0: (3, 1), 1: (4, 1), 2: (3, 2)}


def test_expected_totals_by_hand(spark):
    # After a month May has grown from two incidents to three, so June's four will be six.
    rows = [("2024-05", "2024-05")] * 2 + [("2024-05", "2024-06")] + [("2024-06", "2024-06")] * 4 + [("2024-04", "2024-05")]
    kept = incidents(spark, [{"crime_id": "", "month": m, "fetch_month": f} for m, f in rows])
    assert sorted(map(tuple, revisions.expected_totals(kept).collect())) == [("x", "2024-05", 1, 3, 3.0), ("x", "2024-06", 0, 4, 6.0)]
    assert revisions.expected_totals(kept.filter("false")).collect() == []


def test_revised_figures_by_hand(spark):
    row = lambda i, status, category="theft": {"crime_id": i, "fetch_month": "2024-05", "month": "2024-05", "category": category, "outcome_status": status}
    before = incidents(spark, [row("solved", None), row("reopened", "Charged"), row("moved", None), row("", None, None)])
    after = incidents(spark, [row("solved", "Charged"), row("reopened", None), row("moved", None, "drugs"), row("new", None), row("", None, None)])
    found = {r.category: tuple(r)[3:] for r in revisions.revised_figures(before, after).collect()}
    assert found == {"theft": (2, 1, 1, 1, 0, 1, 2), "drugs": (0, 0, 0, 0, 1, 0, 1), None: (1, 0, 0, 0, 0, 0, 1)}


def test_revised_figures_of_odd_rows(spark, scratch):
    day = datetime.datetime
    row = lambda i, **more: dict.fromkeys(schemas.INCIDENT_COLUMNS) | {"crime_id": i, "fetch_month": "2024-05", "city": "x", "month": "2024-05", "category": "theft", "loaded_at": day(2024, 6, 1)} | more
    landed = [
        # Without an id: a copy, the same place written differently, and rows that differ in one column only.
        row("", latitude="1.5"), row("", latitude="1.5"), row("", latitude="1.50"), row("", latitude="1.6"), row(None, latitude="1.5"), row("", context="late", loaded_at=day(2024, 12, 1)),
        # One id in two cities and two fetches; the second fetch came late and moved it.
        row("a"), row("a", city="y"), row("a", fetch_month="2024-06", category="drugs", loaded_at=day(2024, 12, 1)),
        row("b"), row("b", category=None, loaded_at=day(2024, 12, 1)), row("c", loaded_at=None)]
    message = lambda n, i, status, at: dict.fromkeys(schemas.OUTCOME_UPDATES.names) | {"update_id": n, "crime_id": i, "outcome_status": status, "recorded_at": at}
    messages = [message(1, "a", "Charged", day(2024, 11, 5)), message(1, "a", "Charged", day(2024, 11, 5)), message(2, "", "Charged", day(2025, 1, 1)), message(3, None, "Charged", day(2025, 1, 1))]
    spark.createDataFrame(landed, schemas.RAW_INCIDENTS).write.parquet(os.path.join(scratch, "incidents.parquet"))
    spark.createDataFrame(messages, schemas.OUTCOME_UPDATES).write.parquet(os.path.join(scratch, "outcome_updates.parquet"))
    found = {(r.city, r.category): tuple(r)[3:] for r in revisions.explain_revised_figures(spark, scratch).collect()}
    assert found == {("x", "theft"): (5, 2, 1, 0, 0, 1, 5), ("y", "theft"): (1, 0, 1, 0, 0, 0, 0), ("x", "drugs"): (0, 1, 0, 0, 0, 0, 1), ("x", None): (0, 0, 0, 0, 1, 0, 1)}


def test_revised_figures_shuffle_no_whole_rows(spark, sf0001):
    def shuffled(node):
        children = node.children()
        below = [shuffled(children.apply(i)) for i in range(children.size())]
        return set().union(*below, re.findall(r"[a-z_]+(?=#)", node.output().mkString(" ")) if node.nodeName() == "Exchange" else [])

    columns = shuffled(revisions.explain_revised_figures(spark, sf0001)._jdf.queryExecution().executedPlan().initialPlan())
    assert "crime_id" in columns and not columns & {"context", "street_name", "location_type", "latitude", "longitude"}


class Stopped(Exception):
    pass


def test_withdrawal_stopped_after_every_step(spark, sf0001, scratch, monkeypatch):
    raw = read_incidents(spark, sf0001)
    months = revisions.month_folders(spark, run_ingest(spark, sf0001, scratch)["table"])
    faulty = (F.col("city") == "Aldmere") & (F.col("loaded_at") >= "2024-09-01") & (F.col("loaded_at") < "2024-10-01")
    revisions.publish_months(spark, "withdrawal_test", months)
    shown = lambda: spark.table("withdrawal_test").select(*schemas.INCIDENT_COLUMNS)
    n, commit, stops = shown().count(), maintenance.commit_folder, 0

    def commit_and_stop(*args):
        commit(*args)
        raise Stopped

    monkeypatch.setattr(maintenance, "commit_folder", commit_and_stop)
    run = os.path.join(scratch, "run")
    while True:
        try:
            after = revisions.withdraw_fetch(spark, "withdrawal_test", months, raw, faulty, run)
            break
        except Stopped:
            stops += 1
            assert shown().count() == n
    monkeypatch.undo()
    expected = kept_from_raw(raw.filter(~F.coalesce(faulty, F.lit(False))))
    assert stops == 3 and shown().count() == expected.count() < n and shown().exceptAll(expected).isEmpty()
    assert spark.read.schema(schemas.INCIDENTS).parquet(os.path.join(run, "withdrawn")).filter(~faulty).isEmpty()
    kept = [m for m in months if after.get(m) == months[m]]
    assert 0 < len(kept) < len(months)
    again = revisions.withdraw_fetch(spark, "withdrawal_test", after, raw.filter(~faulty), faulty, os.path.join(scratch, "again"))
    assert again == after
    everything = revisions.withdraw_fetch(spark, "withdrawal_test", after, raw, F.lit(True), os.path.join(scratch, "all"))
    assert everything == {} and shown().isEmpty()


def test_pay_bands_take_thresholds_in_any_order(spark, sf0001):
    table = read_officers(spark, sf0001)
    one, other = (officers.pay_bands(table, dict(bands), "low").collect() for bands in ([(10, "a"), (40_000, "b")], [(40_000, "b"), (10, "a")]))
    assert sorted(one, key=str) == sorted(other, key=str)


def test_nearest_above_passes_long_chains_and_cycles(spark):
    n = 1000
    chain = [(i, i + 1) for i in range(n)] + [(n, None)]
    nodes = spark.createDataFrame(chain + [(2001, 2002), (2002, 2001), (2003, 2001), (3001, 9999), (3002, None)], "id long, boss long")
    found = nearest_above(nodes, "id", "boss", spark.createDataFrame([(n - 10,)], "id long")).collect()
    assert {(r.id, r.above, r.links) for r in found} == {(i, n - 10, n - 10 - i) for i in range(n - 10)}
