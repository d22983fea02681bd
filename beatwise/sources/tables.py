"""Reading landed tables and writing results.

Every reader takes the folder that holds the tables as an argument and applies
the declared schema. Writers never overwrite a location that is being read:
callers pass a fresh output path and publish it afterwards.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from beatwise.session import checkpoint_dir
from beatwise.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_outcome_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcome_updates")


def read_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "officers")


def read_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forces")


def new_location(parent: str, prefix: str) -> str:
    """A fresh, not yet existing folder under ``parent`` for one write."""
    return os.path.join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists", sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path`` and return the path.

    The default mode refuses to replace existing data, so a job can never
    overwrite the location it reads from. ``sort_by`` clusters the rows of
    each task's files by those columns (after the folder columns), so the
    row-group min/max statistics are narrow and filters on them skip row
    groups. The sort is per task: no extra shuffle, and no folder value is
    forced into one task, so a month holding a large share of rows still
    writes from every task.
    """
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it from there.

    Like a checkpoint this cuts lineage. But the size of what is read is known,
    so a small table can be broadcast; a checkpoint keeps the estimate of the
    plan behind it, which grows out of all bounds when a loop joins a table with itself.
    """
    path = new_location(os.path.join(checkpoint_dir(df.sparkSession), "beatwise"), name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
