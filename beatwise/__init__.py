"""beatwise: incident analytics on Spark DataFrames.

Landing, validation, summary tables, reports, data-quality checks, batch table
changes and streaming upkeep for police-recorded incident data, written as
ordinary DataFrame jobs so Catalyst plans them and executors run them.

Subpackages:
  functions  Column expressions (exact percentages, text and date helpers).
  sources    Declared schemas, table readers and writers, snapshot publishing.
  operators  Reusable DataFrame operators (ranking, period change, checks, changes).
  plans      The jobs: ingest, summaries, reports and the queries built on them.
  streaming  Structured Streaming versions of the landing and upkeep jobs.
"""

__version__ = "0.1.0"
