"""Subtotals, star schema and areas: DuckDB statements, laws, and hand-made rows."""

import pytest
from pyspark.sql import functions as F

from beatwise.functions.text import capitalise_words, collapse_spaces
from beatwise.plans import dashboards
from beatwise.plans.ingest import load_kept_incidents
from beatwise.sources import schemas
from beatwise.sources.tables import read_forces
from tests.compare import assert_matches, duck_rows, normalise


@pytest.mark.parametrize("query,sql", [(dashboards.dashboard_subtotals, dashboards.DASHBOARD_SUBTOTALS_SQL),
                                       (dashboards.hotspot_areas, dashboards.HOTSPOT_AREAS_SQL)], ids=["subtotals", "areas"])
def test_matches_duckdb(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


def test_subsets_sum_to_the_total_on_odd_rows(spark, odd_dir):
    groups = dashboards.dashboard_subtotals(spark, odd_dir)
    sums = groups.groupBy("by_city", "by_category", "by_month").agg(F.sum("incident_count"), F.sum("unsolved_count")).collect()
    assert len(sums) == 8 and len({tuple(r)[3:] for r in sums}) == 1
    n = load_kept_incidents(spark, odd_dir).count()
    assert sums[0][3] == n == dashboards.build_star_schema(spark, odd_dir).agg(F.sum("incident_count")).first()[0]


def test_null_category_is_no_subtotal(spark):
    rows = [("a", None, "2024-05", "s"), ("a", "x", "2024-05", "s"), (None, "x", "2024-06", None)]
    kept = spark.createDataFrame(rows, "city string, category string, month string, street_name string").withColumn("outcome_status", F.lit(None).cast("string"))
    found = {tuple(r) for r in dashboards.subtotals(kept).filter("not by_city and not by_month").collect()}
    assert found == {(False, False, False, None, None, None, 3, 3, 1), (False, True, False, None, None, None, 1, 1, 1), (False, True, False, None, "x", None, 2, 2, 1)}


def test_star_schema_gives_back_the_rows(spark, sf001):
    wide = dashboards.build_star_schema(spark, sf001)
    # Street names are cleaned by the library's own rule; its tests are elsewhere.
    _, _, rows = duck_rows(sf001, dashboards.STAR_SCHEMA_ROWS_SQL)
    names = ["month", "year", "month_number", "city", "region_name", "category", "street_name", "outcome_status"]
    expected = spark.createDataFrame(rows, wide.select(*names, "incident_count").schema).withColumn(
        "street_name", capitalise_words(collapse_spaces(F.col("street_name")))).groupBy(*names).agg(F.sum("incident_count"))
    assert normalise(wide.select(*names, "incident_count").collect()) == normalise(expected.collect())


def test_later_load_keeps_keys(spark, sf0001, scratch):
    kept, forces = load_kept_incidents(spark, sf0001), read_forces(spark, sf0001)
    first = dashboards.write_star_schema(kept.filter("month < '2024-07' and category is not null"), forces, scratch)
    second = dashboards.write_star_schema(kept, forces, scratch, previous=first)
    for name, columns in dashboards.DIMENSIONS.items():
        old, new = ({tuple(r[c] for c in columns): r[f"{name}_key"] for r in spark.read.parquet(p[name]).collect()} for p in (first, second))
        assert old.items() <= new.items() and len(set(new.values())) == len(new) == spark.read.parquet(second[name]).count()
    assert spark.read.parquet(second["facts"]).agg(F.sum("incident_count")).first()[0] == kept.count()
    assert spark.read.parquet(second["facts"]).columns == [f"{n}_key" for n in dashboards.DIMENSIONS] + ["incident_count"]


def test_cells_are_exact(spark):
    texts = ["51.29", "0.29", "-0.29", "-0.2900", "-0.291", "-.5", "+5.", "0.57", "51.2999999999999999999999999", "-0.0000000000000000000001", "-0", "007.1"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(dashboards.cell_number(F.col("t"))).collect()]
    assert found == [5129, 29, -29, -29, -30, -50, 500, 57, 5129, -1, 0, 710]


def test_winding_area(spark):
    # A made-up spiral of dense cells, touching at corners only, and one dense cell apart from it.
    path, a, b, step = [(0, 0)], 0, 0, 2
    for turn in range(12):
        da, db = [(1, 1), (1, -1), (-1, -1), (-1, 1)][turn % 4]
        for _ in range(step):
            a, b = a + da, b + db
            path.append((a, b))
        step += 2
    cells = {(5000 + x, y) for x, y in path} | {(0, 500)}
    empty = dict.fromkeys(schemas.INCIDENT_COLUMNS)
    rows = [empty | {"latitude": f"{x / 100:.2f}", "longitude": f"{(y + 0.5) / 100:.3f}", "category": c} for x, y in cells for c in ("b", "a", None)]
    rows += [empty | {"latitude": "70.001", "longitude": "1"}] * 2 + [empty | {"latitude": "", "longitude": "1"}] * 9
    found = sorted(tuple(r) for r in dashboards.dense_areas(spark.createDataFrame(rows, schemas.RAW_INCIDENTS), dense=2).collect())
    assert [r[:4] + r[6:] for r in found] == [(0, 500, 1, 3, "a"), (*min(cells - {(0, 500)}), len(cells) - 1, 3 * len(cells) - 3, "a")]
