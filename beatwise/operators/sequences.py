"""Counting steps between consecutive rows of a key, without one task per key.

A per-key window puts every row of a key in one task, so a key holding a
third of all rows would be a third of the work in one place. Here the rows
are range-partitioned on (key, order...) instead: the range boundaries come
from a sample, so a hot key's rows are split over as many tasks as its share
needs. Each task sorts its range and counts the (previous value, value) steps
between consecutive rows of the same key in one vectorized pass over Arrow
batches, and reports its first and last row. A key that straddles a range
boundary is stitched from those edge rows: a table of two rows per range,
ordered by range number. Only per-task step counts and edge rows leave the
tasks, and they are checkpointed so the Python pass runs once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.session import checkpoint_dir

RANGE_ROWS = 2_000_000
_PARTS = "kind string, range_id long, key string, prev_value string, value string, steps long"


def _range_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step counts of one sorted range, plus its first and last (key, value)."""
    range_id = TaskContext.get().partitionId()
    counts: dict[tuple, int] = {}
    first = last = None
    for batch in batches:
        if batch.empty:
            continue
        keys, values = batch["_key"].astype(object), batch["_value"].astype(object)
        prev_keys, prev_values = keys.shift(1), values.shift(1)
        if last is not None:
            prev_keys.iloc[0], prev_values.iloc[0] = last
        if first is None:
            first = (keys.iloc[0], values.iloc[0])
        same = (keys == prev_keys).to_numpy()
        steps = pd.DataFrame({"p": prev_values[same], "v": values[same]}).value_counts(dropna=False)
        for (p, v), n in steps.items():
            pair = (None if pd.isna(p) else p, None if pd.isna(v) else v)
            counts[pair] = counts.get(pair, 0) + int(n)
        last = (keys.iloc[-1], values.iloc[-1])
    rows = [("step", range_id, None, p, v, n) for (p, v), n in counts.items()]
    if first is not None:
        rows.append(("first", range_id, first[0], None, None if pd.isna(first[1]) else first[1], 0))
        rows.append(("last", range_id, last[0], None, None if pd.isna(last[1]) else last[1], 0))
    yield pd.DataFrame(rows, columns=["kind", "range_id", "key", "prev_value", "value", "steps"])


def consecutive_step_counts(df: DataFrame, key: str, order: Sequence[str], value: str,
                            ranges: int | None = None, rows: int = 0) -> DataFrame:
    """``(prev_value, value, steps)``: how often ``value`` follows ``prev_value`` between
    consecutive rows of one ``key`` in ``order`` (``order`` must make rows of a key distinct).

    ``key`` and ``value`` are strings; null values are values like any other,
    while rows with a null key have no neighbours.
    ``ranges`` is the number of range partitions. By default it is the shuffle
    partition count, or more where ``rows``, the rough size of ``df``, would
    put over RANGE_ROWS rows in each.
    """
    spark = df.sparkSession
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // RANGE_ROWS + 1)
    sort = ["_key", *order]
    ranged = (df.select(F.col(key).alias("_key"), *order, F.col(value).alias("_value"))
              .repartitionByRange(ranges, *sort)
              .sortWithinPartitions(*sort)
              .select("_key", "_value"))
    checkpoint_dir(spark)
    parts = ranged.mapInPandas(_range_steps, _PARTS).checkpoint(eager=True)
    within = parts.filter(F.col("kind") == "step").select("prev_value", "value", "steps")
    # Two edge rows per non-empty range: a range's first row is preceded by the
    # last row of the nearest non-empty range before it. The window runs over
    # this table only, whose size is bounded by the range count.
    edges = parts.filter(F.col("kind") != "step").withColumn(
        "_edge_order", F.when(F.col("kind") == "first", F.lit(0)).otherwise(F.lit(1)))
    along = Window.orderBy("range_id", "_edge_order")
    stitched = (edges.select("kind", "key", "value",
                             F.lag("key").over(along).alias("_prev_key"),
                             F.lag("value").over(along).alias("prev_value"))
                .filter((F.col("kind") == "first") & (F.col("_prev_key") == F.col("key")))
                .select("prev_value", "value", F.lit(1).cast("long").alias("steps")))
    return (within.unionByName(stitched)
            .groupBy("prev_value", "value").agg(F.sum("steps").cast("long").alias("steps")))
