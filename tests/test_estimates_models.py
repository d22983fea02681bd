"""Approximate answers against exact ones, the forecast against DuckDB, the risk model on held-out rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from beatwise.plans import estimates, models
from tests.compare import assert_matches, duck_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_distinct_streets_within_five_percent(spark, data_dir):
    est = {r["city"]: r["distinct_streets_est"] for r in estimates.approx_distinct_streets(spark, data_dir).collect()}
    _, _, exact = duck_rows(data_dir, "SELECT city, count(DISTINCT street_name) FROM incidents GROUP BY city")
    assert set(est) == {r[0] for r in exact}
    for city, n in exact:
        assert abs(est[city] - n) <= 0.05 * n


def test_top_streets_meet_bounds(spark, sf001):
    from beatwise.plans.ingest import INGEST_INCIDENTS_SQL
    got = {(r["city"], r["street_name"]): r["est_count"] for r in estimates.approx_top_streets(spark, sf001).collect()}
    _, _, exact = duck_rows(sf001, f"SELECT city, street_name, count(*) FROM ({INGEST_INCIDENTS_SQL}) "
                                   "WHERE street_name IS NOT NULL GROUP BY ALL")
    n = sum(r[2] for r in exact)
    counts = {(r[0], r[1]): r[2] for r in exact}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, e in got.items():
        assert abs(e - counts[key]) <= 0.001 * n


def test_delay_quantiles_rank_within_tolerance(spark, sf001):
    got = estimates.approx_outcome_delay_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW u AS SELECT DISTINCT ON (update_id) * FROM '{sf001}/outcome_updates.parquet'")
    con.execute("""CREATE VIEW d AS SELECT city, date_diff('day', CAST(month || '-01' AS DATE),
                   CAST(try_strptime(outcome_date, '%d/%m/%Y') AS DATE)) AS delay FROM u
                   WHERE regexp_full_match(outcome_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   AND try_strptime(outcome_date, '%d/%m/%Y') IS NOT NULL""")
    for row in got:
        delays = sorted(r[0] for r in con.execute("SELECT delay FROM d WHERE city = ?", [row["city"]]).fetchall())
        assert row["messages"] == len(delays)
        for value, target in ((row["median_days"], 0.5), (row["p90_days"], 0.9)):
            lo = sum(1 for d in delays if d < value) / len(delays)
            hi = sum(1 for d in delays if d <= value) / len(delays)
            assert lo - 0.01 <= target <= hi + 0.01


def test_forecast_matches_duckdb(spark, sf001):
    assert_matches(models.monthly_volume_forecast(spark, sf001), sf001, models.MONTHLY_VOLUME_FORECAST_SQL)


def test_risk_model_beats_base_rate_on_held_out_rows(spark, sf001):
    scored = models.unsolved_risk_model(spark, sf001).cache()
    assert scored.count() > 0
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="unsolved_risk", labelCol="unsolved").evaluate(scored)
    assert auc > 0.7
    assert scored.filter((F.col("unsolved_risk") < 0) | (F.col("unsolved_risk") > 1)).count() == 0
