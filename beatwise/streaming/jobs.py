"""Streaming jobs over landing folders.

Each job reads its source as a stream with the declared schema in a
checkpointed query (so a stopped or failed run resumes where it left off,
without losing or repeating input), and writes every micro-batch into an
epoch-keyed Parquet log: batch ``n`` goes to ``<sink>/epoch=n``, replacing
only its own folder if the batch is retried. The incident ingest keeps no
state at all: its rows are de-duplicated when the log is read. The counting
jobs keep theirs in stateful operators, and their current table is the latest
row per key across the log.

Results never depend on arrival order: every state update is a maximum or a
count over de-duplicated rows, both order-independent. No watermark is set,
because no row may be dropped for lateness; for very large key spaces run
with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from beatwise.functions.fingerprint import row_fingerprint
from beatwise.functions.validation import coordinate_value
from beatwise.plans.ingest import keep_latest, rejection_reason, typed, valid_rows
from beatwise.session import checkpoint_dir
from beatwise.sources import schemas
from beatwise.sources.tables import new_location

EPOCH = "epoch"


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing folder (or a single landed file) read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(location):
        # A stream reads folders or patterns; this pattern matches the one file only.
        return reader.option("basePath", os.path.dirname(path)).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


def _epoch_writer(sink: str, reduce: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(os.path.join(sink, f"{EPOCH}={epoch_id}"))
    return write


def run_to_sink(stream: DataFrame, checkpoint: str, sink: str, output_mode: str = "update",
                available_now: bool = True, name: str | None = None,
                reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Start the query with its checkpoint; with ``available_now`` process what has landed and stop.

    ``reduce`` is applied to each micro-batch before it is written.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(_epoch_writer(sink, reduce))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The current table of an epoch log: for each key, the row of the latest epoch."""
    log = spark.read.parquet(sink)
    latest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(EPOCH).desc())
    return log.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").drop("_rank", EPOCH)


def _digest(columns: list[str]) -> Column:
    return row_fingerprint(columns)


# --- the stream transformations --------------------------------------------------

def fetch_counts_stream(incidents: DataFrame) -> DataFrame:
    """Distinct-row counts per (city, fetch_month); de-duplication state holds only digests."""
    rows = incidents.select("city", "fetch_month", _digest(schemas.INCIDENT_COLUMNS).alias("_row"))
    distinct_rows = rows.dropDuplicates(["_row"])
    return distinct_rows.groupBy("city", "fetch_month").agg(F.count(F.lit(1)).alias("incident_count"))


def outcome_latest_stream(messages: DataFrame) -> DataFrame:
    """Running latest message per crime: maximum of (recorded_at, update_id); replays change nothing."""
    return messages.groupBy("crime_id").agg(
        F.max(F.struct("recorded_at", "update_id", "outcome_status", "outcome_date")).alias("latest"))


def daily_outcome_counts_stream(messages: DataFrame) -> DataFrame:
    """Distinct messages per city and one-day window of recording time."""
    distinct_messages = messages.select("update_id", "city", "recorded_at").dropDuplicates(["update_id"])
    return distinct_messages.groupBy("city", F.window("recorded_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"))


def quarantine_stream(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("reason", rejection_reason(incidents)).filter(F.col("reason").isNotNull())


# --- jobs with explicit locations --------------------------------------------------

def run_incident_ingest(spark: SparkSession, source: str, checkpoint_root: str, table_sink: str,
                        quarantine_sink: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Ingest landed incident files: kept rows into a log of batches, invalid rows to a quarantine folder.

    The stream holds no state: each micro-batch is reduced to its own kept
    rows, and rows of different batches meet when the log is read.

    Returns both queries. Without ``available_now`` both keep running until stopped.
    """
    incidents = stream_source(spark, source, schemas.RAW_INCIDENTS, max_files_per_trigger)
    rejects = (quarantine_stream(incidents).writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))
               .option("path", quarantine_sink))
    rejects = (rejects.trigger(availableNow=True) if available_now else rejects).start()
    kept = run_to_sink(valid_rows(incidents), os.path.join(checkpoint_root, "kept"), table_sink,
                       "append", available_now, reduce=keep_latest)
    if available_now:
        rejects.awaitTermination()
    return [kept, rejects]


def read_ingested(spark: SparkSession, table_sink: str) -> DataFrame:
    """The kept incident table: the same choice among all logged rows that each batch made among its own."""
    log = spark.read.schema(schemas.RAW_INCIDENTS).parquet(table_sink)
    return typed(keep_latest(log))


def read_outcome_latest(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["crime_id"]).select(
        "crime_id", "latest.update_id", "latest.outcome_status", "latest.outcome_date", "latest.recorded_at")


def read_fetch_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["city", "fetch_month"]).select("city", "fetch_month", "incident_count")


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    current = read_latest(spark, sink, ["city", "w"])
    return current.select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "messages")


# --- (spark, data_dir) entry points: process everything landed, then read the table --

def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_location(os.path.join(checkpoint_dir(spark), "beatwise-streams"), name)
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def stream_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per city and fetch month maintained from the landing stream."""
    checkpoint, sink = _run_dirs(spark, "fetch-counts")
    source = stream_source(spark, os.path.join(data_dir, "incidents.parquet"), schemas.RAW_INCIDENTS)
    run_to_sink(fetch_counts_stream(source), checkpoint, sink)
    return read_fetch_counts(spark, sink)


def stream_outcome_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outcome of every crime kept from the message stream."""
    checkpoint, sink = _run_dirs(spark, "outcome-latest")
    source = stream_source(spark, os.path.join(data_dir, "outcome_updates.parquet"), schemas.OUTCOME_UPDATES)
    run_to_sink(outcome_latest_stream(source), checkpoint, sink)
    return read_outcome_latest(spark, sink)


def stream_daily_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome messages per city and day of recording, from the message stream."""
    checkpoint, sink = _run_dirs(spark, "daily-outcomes")
    source = stream_source(spark, os.path.join(data_dir, "outcome_updates.parquet"), schemas.OUTCOME_UPDATES)
    run_to_sink(daily_outcome_counts_stream(source), checkpoint, sink)
    return read_daily_counts(spark, sink)


def stream_incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept incident table built continuously from the landing stream."""
    checkpoint, sink = _run_dirs(spark, "incident-ingest")
    quarantine = sink + "-quarantine"
    run_incident_ingest(spark, os.path.join(data_dir, "incidents.parquet"), checkpoint, sink, quarantine)
    return read_ingested(spark, sink)


_DEDUP = "(SELECT DISTINCT ON (update_id) * FROM outcome_updates)"

STREAM_FETCH_COUNTS_SQL = """
SELECT city, fetch_month, CAST(count(*) AS BIGINT) AS incident_count FROM (SELECT DISTINCT * FROM incidents)
GROUP BY city, fetch_month"""

STREAM_OUTCOME_LATEST_SQL = f"""
SELECT crime_id, arg_max({{'u': update_id, 's': outcome_status, 'd': outcome_date, 'r': recorded_at}},
                          (recorded_at, update_id)) AS m FROM {_DEDUP} GROUP BY crime_id"""
STREAM_OUTCOME_LATEST_SQL = ("SELECT crime_id, m.u AS update_id, m.s AS outcome_status, m.d AS outcome_date, "
                             f"m.r AS recorded_at FROM ({STREAM_OUTCOME_LATEST_SQL})")

STREAM_DAILY_OUTCOME_COUNTS_SQL = f"""
SELECT city, date_trunc('day', recorded_at) AS window_start,
       date_trunc('day', recorded_at) + INTERVAL 1 DAY AS window_end, CAST(count(*) AS BIGINT) AS messages
FROM {_DEDUP} GROUP BY ALL"""
