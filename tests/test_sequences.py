"""Consecutive-step counts against a plain Python walk over the sorted rows."""

import random

import pytest
from pyspark.sql import functions as F

from beatwise.operators.sequences import consecutive_step_counts


def _brute_force(rows):
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1], r[2]))
    counts = {}
    for before, after in zip(ordered, ordered[1:]):
        if before[0] == after[0]:
            counts[(before[3], after[3])] = counts.get((before[3], after[3]), 0) + 1
    return counts


def _made_up_rows():
    # Made-up history: one key holds most rows (so it spans several ranges),
    # many small keys, null values, a null key, and keys with one row only.
    rng = random.Random(7)
    statuses = ["open", "charged", "closed", None]
    rows = [("hot", day, i, rng.choice(statuses)) for i, day in enumerate(rng.choices(range(400), k=3000))]
    rows += [(f"k{n:03d}", rng.randrange(50), 10_000 + n * 10 + j, rng.choice(statuses))
             for n in range(300) for j in range(rng.randrange(1, 5))]
    rows += [(None, 1, 99_999, "open"), (None, 2, 99_998, "closed"), ("solo", 3, 99_997, "open")]
    return rows


@pytest.mark.parametrize("ranges", [1, 3, 8, 40])
def test_step_counts_match_brute_force(spark, ranges):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "key string, day int, seq long, status string")
    got = {(r.prev_value, r.value): r.steps
           for r in consecutive_step_counts(df, "key", ["day", "seq"], "status", ranges).collect()}
    assert got == _brute_force(rows)


def test_hot_key_is_spread_over_ranges(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "key string, day int, seq long, status string")
    per_range = (df.repartitionByRange(8, "key", "day", "seq")
                 .groupBy(F.spark_partition_id().alias("r")).count().collect())
    assert max(r["count"] for r in per_range) < 0.5 * len(rows)
