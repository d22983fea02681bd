"""The jobs: ingest, summaries, reports and the queries built on them.

Every public query function takes ``(spark, data_dir)``, reads the landed
tables from ``data_dir`` with their declared schemas and returns a DataFrame.
The transformations underneath take and return DataFrames, so the same logic
runs on a stored table, a test frame or a streaming micro-batch.
"""
