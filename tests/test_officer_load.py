"""Loading officers under rules. Officers that are not read from a table are made up for the tests."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from beatwise.plans import officers
from tests.compare import assert_matches

FIELDS = "officer_id long, supervisor_id long, email string, salary int"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(officers.load_officer_table(spark, data_dir), data_dir, officers.LOAD_OFFICER_TABLE_SQL)


def read(spark, paths):
    aside = {r.officer_id: (r.broken_rule, r.created_at) for r in spark.read.parquet(paths["set_aside"]).collect()}
    return {r.officer_id: r for r in spark.read.schema(officers.OFFICER_TABLE).parquet(paths["table"]).collect()}, aside


def test_first_broken_rule_counts_and_later_loads_append(spark, scratch):
    first = spark.createDataFrame([(1, None, "a@x", None), (2, 4, "a@x", 5), (3, 1, "b@x", 0), (4, 9, None, 0), (5, 3, "b@x", 1), (6, 7, "c@x", 1)], FIELDS)
    june, july = datetime.datetime(2024, 6, 1), datetime.datetime(2024, 7, 1)
    table = os.path.join(scratch, "officers")
    loaded, aside = read(spark, officers.run_officer_load(first, table, scratch, june))
    assert set(loaded) == {1, 5} and loaded[1].created_at == june and loaded[1].salary is None and loaded[1].rank_title == "Constable"
    # A supervisor who is set aside still counts, and so does not save the address of the one who is.
    assert aside == {2: ("email_unique", None), 3: ("salary_positive", None), 4: ("email_not_null", None), 6: ("supervisor_exists", None)}
    second = spark.createDataFrame([(7, 1, "a@x", 5), (8, 5, "d@x", 5)], FIELDS)
    loaded, aside = read(spark, officers.run_officer_load(second, table, scratch, july, append_to_stored=True))
    assert {i: r.created_at for i, r in loaded.items()} == {1: june, 5: june, 8: july} and aside == {7: ("email_unique", None)}


def test_rules_from_a_file_can_stop_a_load(spark, scratch):
    rules = os.path.join(scratch, "rules.json")
    with open(rules, "w") as file:
        json.dump([{"rule": "paid", "violated_when": "salary < 10", "stops_load": True}], file)
    table = os.path.join(scratch, "officers")
    row = spark.createDataFrame([(1, 50, None, 12)], FIELDS)
    with pytest.raises(ValueError, match="paid=1"):
        officers.run_officer_load(row.withColumn("salary", F.lit(9).cast("int")), table, scratch, officers.LOAD_TIME, rules)
    assert not os.path.exists(table)
    loaded, aside = read(spark, officers.run_officer_load(row, table, scratch, officers.LOAD_TIME, rules))
    assert set(loaded) == {1} and not aside
