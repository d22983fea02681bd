"""Approximate answers that stay cheap at any scale: distinct counts,
heavy hitters and delay quantiles.

Distinct counts and quantiles use mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``): each task builds a
fixed-size sketch and only sketches cross the shuffle, so a city holding a
third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import month_start, parse_day_month_year
from beatwise.plans.ingest import load_kept_incidents
from beatwise.plans.quality import distinct_messages
from beatwise.sources.tables import read_incidents, read_outcome_updates


def distinct_estimate(df: DataFrame, by: str, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group (relative std. error ``rsd``)."""
    return df.groupBy(by).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def heavy_hitters(df: DataFrame, keys: list[str], share: float, name: str) -> DataFrame:
    """Groups holding at least ``share`` of all rows, with their row counts.

    Counting is a partial/final hash aggregation, so the hot group is reduced
    inside every task before the shuffle; the total is a scalar subquery in
    the same plan, not a round trip through the driver. The counts are exact,
    which is within any error bound the estimate is allowed.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("_n") >= total * F.lit(share))
            .select(*keys, F.col("_n").cast("double").alias(name)))


def delay_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact message count and approximate median and 90th percentile delay in days."""
    dated = messages.select(
        "city", F.datediff(parse_day_month_year(F.col("outcome_date")), month_start(F.col("month")))
        .alias("delay_days"))
    dated = dated.filter(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return dated.groupBy("city").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "city", "messages", F.col("_q")[0].cast("double").alias("median_days"),
        F.col("_q")[1].cast("double").alias("p90_days"))


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct street names per city over every landed row."""
    return distinct_estimate(read_incidents(spark, data_dir), "city", "street_name", "distinct_streets_est")


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets holding at least one percent of kept incidents with a street name."""
    kept = load_kept_incidents(spark, data_dir).filter(F.col("street_name").isNotNull())
    return heavy_hitters(kept, ["city", "street_name"], 0.01, "est_count")


def approx_outcome_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of outcome delay per city."""
    return delay_quantiles(distinct_messages(read_outcome_updates(spark, data_dir)))
