"""Hierarchies of made-up officers: long chains, cycles and unknown supervisors."""

import random

import pytest

from beatwise.operators import hierarchy
from beatwise.plans import officers
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_officers_outside_match_duckdb(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(officers.officers_outside_hierarchy(spark, data_dir), data_dir, officers.OFFICERS_OUTSIDE_HIERARCHY_SQL)


@pytest.fixture()
def rounds(monkeypatch):
    saved = []
    save = hierarchy._save
    monkeypatch.setattr(hierarchy, "_save", lambda df: saved.append(1) or save(df))
    return saved


def test_long_chain(spark, rounds):
    n = 10_000
    nodes = spark.createDataFrame([(i, i - 1 if i else None) for i in range(n)], "id long, boss long")
    levels = hierarchy.hierarchy_levels(nodes, "id", "boss")
    assert len(rounds) < 20
    assert {tuple(r) for r in levels.collect()} == {(i, i + 1) for i in range(n)}
    totals = hierarchy.subtree_totals(levels, nodes, "id", "boss", nodes.selectExpr("id", "id as value"), "value")
    assert len(rounds) < 40
    assert {tuple(r) for r in totals.collect()} == {(i, n - i, i, sum(range(i, n))) for i in range(n)}


def test_long_cycle_with_tails(spark, rounds):
    cycle, tail = 3000, 2000
    parents = {5 + i: 5 + (i + 1) % cycle for i in range(cycle)} | {10_000 + i: 10_000 + i - 1 if i else 77 for i in range(tail)} | {1: 1, 2: 1, 3: 99_999, 4: 3}
    nodes = spark.createDataFrame(list(parents.items()) + [(200_000, None), (200_001, 200_000)], "id long, boss long")
    found = {tuple(r) for r in hierarchy.outside_hierarchy(nodes, "id", "boss").collect()}
    expected = {(5 + i, "cycle", 5, 0) for i in range(cycle)} | {(10_000 + i, "cycle", 5, i + 1) for i in range(tail)}
    assert found == expected | {(1, "cycle", 1, 0), (2, "cycle", 1, 1), (3, "unknown_parent", 99_999, 1), (4, "unknown_parent", 99_999, 2)}
    assert len(rounds) < 60


def test_every_officer_is_in_or_out_once(spark):
    rng = random.Random(1)
    nodes = spark.createDataFrame([(i, rng.choice([None, rng.randrange(330), rng.randrange(330)])) for i in range(300)], "id long, boss long")
    inside = [r.id for r in hierarchy.hierarchy_levels(nodes, "id", "boss").collect()]
    outside = [r.id for r in hierarchy.outside_hierarchy(nodes, "id", "boss").collect()]
    assert sorted(inside + outside) == list(range(300))


def test_no_officers(spark):
    nothing = spark.createDataFrame([], "id long, boss long")
    assert hierarchy.hierarchy_levels(nothing, "id", "boss").count() == hierarchy.outside_hierarchy(nothing, "id", "boss").count() == 0
