"""Constraint checks as data-quality jobs.

Each check returns the violating rows (or counts), so a caller can count
them, quarantine them or fail a load. The rules follow check-constraint
logic: a rule whose condition is null for a row is not violated, and null
keys pass uniqueness and reference checks.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _any(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, conds)


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that occur in more than one row or have a null part, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    has_null = _any([F.col(k).isNull() for k in keys])
    return counts.filter((F.col(count_name) > 1) | has_null)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (left anti join).

    Parent keys are reduced to distinct ones first, so a value that fills much
    of the parent table is one row in the join.
    """
    parents = parent.select(F.col(parent_key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    refs = child.filter(F.col(child_key).isNotNull())
    return refs.join(parents, refs[child_key] == parents["_parent_key"], "left_anti")


def shared_values(df: DataFrame, column: str, count_name: str = "shared_by") -> DataFrame:
    """Rows whose non-null ``column`` value is held by more than one row, with the holder count.

    Counts are aggregated first (partial/final), then joined back; only the
    repeated values travel to the join.
    """
    repeated = (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))
    return df.join(repeated, on=column, how="inner")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with the number of null values, from one aggregation."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)"))


def predicate_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which ``rule`` is false; rows where it is null pass."""
    return df.filter(F.coalesce(~rule, F.lit(False)))


def constraint_report(df: DataFrame, row_rules: Mapping[str, str],
                      key_rules: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Violations per named rule, 0 included.

    ``row_rules`` maps a rule name to a SQL condition that is true for a
    violating row; ``key_rules`` maps a rule name to key columns whose
    repeated values violate it (every row of a repeated key counts). Rules are
    data, so a rule set can be loaded from configuration and edited without
    changing code. Row rules are counted in one aggregation.
    """
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(F.expr(cond)).alias(f"r{i}") for i, cond in enumerate(row_rules.values())])
        stacked = ", ".join(f"'{name}', r{i}" for i, name in enumerate(row_rules))
        parts.append(counts.select(F.expr(f"stack({len(row_rules)}, {stacked}) AS (rule, violations)")))
    for name, keys in (key_rules or {}).items():
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                                .cast("long").alias("violations"))
                     .select(F.lit(name).alias("rule"), "violations"))
    report = functools.reduce(DataFrame.unionByName, parts)
    return report.select("rule", F.col("violations").cast("long").alias("violations"))


def read_row_rules(spark: SparkSession, path: str) -> tuple[dict[str, str], list[str]]:
    """Row rules from a JSON-lines file, and the names of those that stop a load.

    Each line has ``rule``, ``violated_when`` (a SQL condition that is true for
    a violating row) and, optionally, ``stops_load``.
    """
    rules = spark.read.schema("rule string, violated_when string, stops_load boolean").json(path).collect()
    return {r["rule"]: r["violated_when"] for r in rules}, [r["rule"] for r in rules if r["stops_load"]]


def enforce(report: DataFrame, fail_on: Sequence[str]) -> DataFrame:
    """Raise when any rule in ``fail_on`` has violations; return the report otherwise."""
    failing = report.filter(F.col("rule").isin(list(fail_on)) & (F.col("violations") > 0)).collect()
    if failing:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in failing)
        raise ValueError(f"load rejected by rules: {detail}")
    return report


def read_table_rules(spark: SparkSession, path: str) -> list[dict]:
    """An ordered rule set for :func:`with_broken_rule` from one JSON file: a list of objects, each a rule."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return json.loads(text)


def with_broken_rule(df: DataFrame, rules: Sequence[Mapping], key: str, stored: DataFrame | None = None, name: str = "broken_rule") -> DataFrame:
    """``df`` with the name of the first rule that each row breaks, or null.

    Each rule has a ``rule`` name and one of

    * ``violated_when``: a SQL condition on the row, null counting as passed;
    * ``column`` and ``exists_in``: the column's value must stand in that column of
      ``df`` or of ``stored``, in any row, whether or not it breaks a rule; null passes;
    * ``unique``: of the rows that break no earlier rule and share a value, the one
      with the lowest ``key`` passes, unless ``stored`` has the value already; null passes.

    Values are reduced to distinct ones before they are joined, so one that
    fills much of the table is no burden.
    """
    checked = df.withColumn(name, F.lit(None).cast("string"))
    for rule in rules:
        passed = F.col(name).isNull()
        if "violated_when" in rule:
            broken, extra = F.expr(rule["violated_when"]), []
        elif "exists_in" in rule:
            column, target = rule["column"], rule["exists_in"]
            known = df.select(target) if stored is None else df.select(target).unionAll(stored.select(target))
            known = known.filter(F.col(target).isNotNull()).distinct().select(F.col(target).alias("_known"))
            checked = checked.join(known, F.col(column) == F.col("_known"), "left")
            broken, extra = F.col(column).isNotNull() & F.col("_known").isNull(), ["_known"]
        else:
            column = rule["unique"]
            first = checked.filter(passed).groupBy(F.col(column).alias("_value")).agg(F.min(key).alias("_first"))
            if stored is not None:
                taken = stored.select(F.col(column).alias("_taken")).distinct()
                first = first.join(taken, F.col("_value") == F.col("_taken"), "left").select(
                    "_value", F.when(F.col("_taken").isNull(), F.col("_first")).alias("_first"))
            checked = checked.join(first, F.col(column) == F.col("_value"), "left")
            broken, extra = F.col(column).isNotNull() & ~F.col(key).eqNullSafe(F.col("_first")), ["_value", "_first"]
        hit = passed & F.coalesce(broken, F.lit(False))
        checked = checked.withColumn(name, F.when(hit, rule["rule"]).otherwise(F.col(name))).drop(*extra)
    return checked
