"""Rows with null keys survive updates and merges, and validation looks at whole values.

All rows here are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from beatwise.functions.text import capitalise_words, collapse_spaces
from beatwise.functions.validation import is_valid_coordinate, is_year_month
from beatwise.operators.changes import fill_defaults, replace_by_key
from beatwise.operators.checks import constraint_report, enforce
from beatwise.operators.hierarchy import hierarchy_levels
from beatwise.operators.patterns import label_bands
from beatwise.plans.officers import extract_dimension
from beatwise.plans.outcomes import apply_updates
from beatwise.sources import schemas


def test_upsert_keeps_each_row_once(spark):
    fields = "id string, city string, note string"
    target = spark.createDataFrame([("a", None, "old"), (None, "x", "keyless"), ("b", "x", "stays"), ("", "x", "empty")], fields)
    batch = spark.createDataFrame([("a", None, "new"), (None, "x", "keyless"), (None, "x", "other"), ("c", "x", "added")], fields)
    merged = replace_by_key(target, batch, ["id", "city"], F.col("id") != "")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        ("a", None, "new"), (None, "x", "keyless"), ("b", "x", "stays"), ("", "x", "empty"), (None, "x", "other"), ("c", "x", "added")], key=str)


def test_outcome_updates_keep_rows_without_id(spark):
    day = datetime.datetime(2024, 5, 1)
    row = {c: None for c in schemas.INCIDENT_COLUMNS} | {"loaded_at": day, "city": "x"}
    kept = spark.createDataFrame([row | {"crime_id": i} for i in (None, "", "a")], schemas.INCIDENTS)
    messages = spark.createDataFrame(
        [(1, "a", "Charged", "02/05/2024", day + datetime.timedelta(days=1))],
        "update_id long, crime_id string, outcome_status string, outcome_date string, recorded_at timestamp_ntz")
    updated = {r["crime_id"]: r["outcome_status"] for r in apply_updates(kept, messages).collect()}
    assert updated == {None: None, "": None, "a": "Charged"}


def test_dimension_keeps_null_keys(spark):
    pairs = spark.createDataFrame([(None, "X"), (None, "Y"), ("a", "Z"), ("a", "Z")], "code string, name string")
    found = {(r[0], r[1], r[2]) for r in extract_dimension(pairs, "code", "name").collect()}
    assert found == {(None, "X", True), (None, "Y", True), ("a", "Z", False)}


def test_final_line_break_is_invalid(spark):
    row = spark.createDataFrame([("2024-05\n", "51.5\n", "2024-05", "51.5")], "m string, c string, m2 string, c2 string").select(
        is_year_month(F.col("m")), is_valid_coordinate(F.col("c"), 90), is_year_month(F.col("m2")), is_valid_coordinate(F.col("c2"), 90)).first()
    assert tuple(row) == (False, False, True, True)


def test_clean_street_names_stay_clean(spark):
    clean = lambda c: capitalise_words(collapse_spaces(c))
    names = spark.createDataFrame([(" 　ßa  HIGH street ",), ("a/b",), ("İstanbul ROAD",), (None,)], "s string")
    once = names.select(clean(F.col("s")).alias("s"))
    assert [r[0] for r in once.collect()] == ["ßa High Street", "A/B", "İstanbul Road", None]
    assert once.select(clean(F.col("s"))).collect() == once.collect()


def test_repeated_officer_below_itself_ends(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (1, 2)], "id long, boss long")
    assert {tuple(r) for r in hierarchy_levels(nodes, "id", "boss").collect()} == {(1, 1), (2, 2)}


def test_chosen_rule_stops_a_load(spark):
    report = constraint_report(spark.createDataFrame([(1,), (-1,)], "n long"), {"positive": "n <= 0", "small": "n > 10"})
    assert enforce(report, ["small"]) is report
    with pytest.raises(ValueError, match="positive=1"):
        enforce(report, ["positive"])


def test_bands_and_defaults(spark):
    rows = spark.createDataFrame([(40.0,), (40.1,), (None,)], "v double")
    assert [r[0] for r in rows.select(label_bands(F.col("v"), [(40, "high"), (25, "medium")], "low")).collect()] == ["medium", "high", "low"]
    target = spark.createDataFrame([], "v double, flag string, n long").schema
    assert tuple(fill_defaults(rows, target, {"flag": "new"}).first()) == (40.0, "new", None)
