"""Batch table changes as transformations that return the table's next state.

Plain Parquet folders cannot be updated in place, so every change returns a
DataFrame that the caller writes to a new location (never over the one being
read) and then publishes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.fingerprint import row_fingerprint


# Enough buckets that one of them stays small in a table of many billion rows; their sizes still fit anywhere.
SERIAL_BUCKETS = 1 << 14


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; expressions see the old row; null leaves rows alone."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def split_where(df: DataFrame, condition: Column, name: str, when_true: str, when_false: str) -> DataFrame:
    """Label each row with its destination; a null condition counts as false."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumn(name, F.when(hit, F.lit(when_true)).otherwise(F.lit(when_false)))


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str], keyed: Column) -> DataFrame:
    """Upsert: batch rows replace target rows with the same key; other batch rows are added.

    Only rows where ``keyed`` is true take part in key matching, in which null
    is a value like any other. Rows without a key (``keyed`` false or null) are
    added unless an identical row is already in the target, so applying the
    same batch twice changes nothing. Both sides go through one shuffle, on
    the key or, for keyless rows, on a fingerprint of the row. The batch must
    hold each key at most once.
    """
    has_key = F.coalesce(keyed, F.lit(False))
    match = F.when(has_key, row_fingerprint(keys)).otherwise(row_fingerprint(target.columns))
    rows = target.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    same = Window.partitionBy("_keyed", "_match")
    ranked = (rows.withColumn("_keyed", has_key).withColumn("_match", match)
              .withColumn("_any_new", F.max("_new").over(same)).withColumn("_all_new", F.min("_new").over(same)))
    winner = F.when(F.col("_keyed"), F.col("_new") == F.col("_any_new")).otherwise(F.col("_new") == F.col("_all_new"))
    return ranked.filter(winner).select(*target.columns)


def fill_defaults(df: DataFrame, schema_fields, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns with their default (or null); an explicit null already present stays null."""
    cols = []
    for field in schema_fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def assign_serials(df: DataFrame, order: Sequence[Column], name: str, start_after: int = 0,
                   buckets: int = SERIAL_BUCKETS, bucket_key: Column | None = None) -> DataFrame:
    """Give every row a unique serial ``start_after + 1 .. start_after + n``.

    Rows are spread over ``buckets`` by a hash of ``bucket_key``, numbered
    within their bucket in ``order``, and offset by the sizes of the buckets
    before them. Only the per-bucket counts (one row per bucket) meet in one
    place, never the rows. The numbering is a pure function of the data, so a
    task re-run after a lost executor assigns the same serials. ``order`` must
    identify rows uniquely for the result to be deterministic.
    """
    key = bucket_key if bucket_key is not None else F.struct(*order)
    with_bucket = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    numbered = with_bucket.withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size"))
                           .alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), on="_bucket", how="inner")
    return joined.withColumn(name, (F.lit(start_after) + F.col("_offset") + F.col("_n")).cast("long")) \
                 .drop("_bucket", "_n", "_offset")
