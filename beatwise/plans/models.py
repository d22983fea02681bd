"""Trend forecasts and an unsolved-risk model.

The forecast is a least-squares line per city computed from five sums in one
aggregation. The risk model is a Spark ML pipeline: hashed categorical
features (a fixed-size vector however many streets there are) and a
logistic regression trained with distributed gradient aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.plans import marts
from beatwise.plans.ingest import load_kept_incidents

FIT_MONTHS = ["2024-05", "2024-06", "2024-07", "2024-08", "2024-09", "2024-10"]


def linear_forecast(monthly: DataFrame, months: list[str] = FIT_MONTHS) -> DataFrame:
    """Ordinary least squares of total_crimes on month number x = 0.. per city; forecast at x = len(months)."""
    numbered = monthly.filter(F.col("month").isin(months)).withColumn(
        "x", F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")).cast("double") - 1)
    y = F.col("total_crimes").cast("double")
    sums = numbered.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * y).alias("sxy"))
    n = F.col("n").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fitted = (sums.filter(F.col("n") >= 2).withColumn("slope", slope)
              .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n))
    return fitted.select("city", F.col("n").cast("long").alias("months_used"), "slope", "intercept",
                         (F.col("intercept") + F.lit(float(len(months))) * F.col("slope")).alias("forecast"))


RISK_FEATURES = ["category", "city", "street_name", "month"]


def unsolved_label(df: DataFrame) -> DataFrame:
    return df.withColumn("unsolved", marts.default_unsolved().cast("double"))


def train_risk_model(train: DataFrame, num_features: int = 1 << 14, reg: float = 0.01, max_iter: int = 50):
    """Fit the hashed-feature logistic regression on labelled rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    prepared = train.fillna("(missing)", subset=RISK_FEATURES)
    hasher = FeatureHasher(inputCols=RISK_FEATURES, outputCol="features", numFeatures=num_features,
                           categoricalCols=RISK_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="unsolved", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr]).fit(prepared)


def score_risk(model, rows: DataFrame) -> DataFrame:
    """Probability of staying unsolved for each row."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows.fillna("(missing)", subset=RISK_FEATURES))
    return scored.withColumn("unsolved_risk", vector_to_array(F.col("probability"))[1])


def holdout_split(kept: DataFrame, test_share: float = 0.2):
    """Deterministic split by a hash of the incident row, so reruns see the same sets."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in ("crime_id", "fetch_month", "city", "loaded_at",
                                                     "street_name")]), F.lit(100))
    labelled = unsolved_label(kept).withColumn("_bucket", bucket)
    cut = int(round(test_share * 100))
    return (labelled.filter(F.col("_bucket") >= cut).drop("_bucket"),
            labelled.filter(F.col("_bucket") < cut).drop("_bucket"))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of each city's monthly totals and the next month's forecast."""
    return linear_forecast(marts.monthly_trend(load_kept_incidents(spark, data_dir)))


def unsolved_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of kept incidents and score the held-out 20% with their unsolved risk."""
    train, test = holdout_split(load_kept_incidents(spark, data_dir))
    model = train_risk_model(train)
    scored = score_risk(model, test)
    return scored.select("crime_id", "fetch_month", "city", "category", "street_name", "month",
                         "unsolved", "unsolved_risk")


MONTHLY_VOLUME_FORECAST_SQL = marts.MONTHLY_TREND_CTE + """,
x AS (SELECT city, CAST(total_crimes AS DOUBLE) AS y,
             CAST(list_position(['2024-05','2024-06','2024-07','2024-08','2024-09','2024-10'], month) - 1 AS DOUBLE) AS x
      FROM monthly WHERE month BETWEEN '2024-05' AND '2024-10'),
f AS (SELECT city, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM x GROUP BY city)
SELECT city, CAST(n AS BIGINT) AS months_used, slope, intercept, intercept + 6 * slope AS forecast FROM f WHERE n >= 2"""
