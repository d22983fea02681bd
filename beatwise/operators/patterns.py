"""Analytical patterns behind the reports: shares, rankings, period change,
running totals, conditional counts, bands, breakdowns and concentration.

Each takes a DataFrame and column names and returns a DataFrame (or a Column),
so the reports are thin calls. Windows here run over already aggregated rows
(one per city, month or street), never over raw incident rows; unpartitioned
windows are therefore bounded by the number of groups, not by the data.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.numeric import exact_percent, rounded_tenths


def _cols(names: str | Sequence[str] | None) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def ordered_window(by: str | Sequence[str] | None, order: Sequence[Column]) -> Window:
    return Window.partitionBy(*_cols(by)).orderBy(*order)


def share_of_total(df: DataFrame, value: str, by: str | Sequence[str], total_name: str,
                   pct_name: str, within: str | Sequence[str] | None = None) -> DataFrame:
    """Sum ``value`` per ``by`` group and give each group's exact rounded share.

    ``within`` names the columns whose groups the share is taken inside
    (for example a street's share of its city); empty means the grand total.
    """
    grouped = df.groupBy(*_cols(by)).agg(F.sum(value).cast("long").alias(total_name))
    whole = F.sum(total_name).over(Window.partitionBy(*_cols(within)))
    return grouped.withColumn(pct_name, exact_percent(F.col(total_name), whole))


def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int,
                    position: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ``position`` keeps the row number.

    The filter on the row number lets Spark plan a per-partition group limit
    before the shuffle.
    """
    numbered = df.withColumn("_position", F.row_number().over(ordered_window(by, order)))
    kept = numbered.filter(F.col("_position") <= n)
    if position:
        return kept.withColumn(position, F.col("_position").cast("long")).drop("_position")
    return kept.drop("_position")


def period_change(df: DataFrame, period: str, value: str, by: str | Sequence[str] | None = None,
                  prev_name: str = "prev_value", abs_name: str = "abs_change",
                  pct_name: str = "pct_change", offset: int = 1) -> DataFrame:
    """Previous row's value, the difference and the exact rounded percent change.

    Gaps in the period sequence are not filled: the previous row is the
    nearest earlier period present.
    """
    w = ordered_window(by, [F.col(period).asc()])
    prev = F.lag(value, offset).over(w)
    return (df.withColumn(prev_name, prev)
              .withColumn(abs_name, F.col(value) - F.col(prev_name))
              .withColumn(pct_name, exact_percent(F.col(abs_name), F.col(prev_name))))


def next_period_change(df: DataFrame, period: str, value: str, by: str | Sequence[str] | None,
                       next_name: str, step_name: str) -> DataFrame:
    """Next row's value and the step to it; rows without a next period get nulls."""
    w = ordered_window(by, [F.col(period).asc()])
    return (df.withColumn(next_name, F.lead(value).over(w))
              .withColumn(step_name, F.col(next_name) - F.col(value)))


def running_total(df: DataFrame, order: str, value: str, by: str | Sequence[str] | None,
                  name: str, peers: bool = False) -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.

    ``peers=False`` uses a rows frame (each row adds itself); ``peers=True``
    uses the default range frame, so rows with equal order values share one
    running total (counts 1, 2, 2 give 1, 5, 5).
    """
    w = ordered_window(by, [F.col(order).asc()])
    if peers:
        frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(frame).cast("long"))


def conditional_counts(df: DataFrame, by: str | Sequence[str], total_name: str,
                       conditions: dict[str, Column]) -> DataFrame:
    """A row count and one count per named predicate, per group, in one pass."""
    aggs = [F.count(F.lit(1)).alias(total_name)]
    aggs += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*_cols(by)).agg(*aggs)


def label_bands(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first threshold strictly exceeded, in the order given; else ``default``."""
    expr = None
    for threshold, label in bands:
        expr = (F.when(value > threshold, F.lit(label)) if expr is None
                else expr.when(value > threshold, F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def keep_frequent_groups(df: DataFrame, by: str | Sequence[str], more_than: int) -> DataFrame:
    """Rows whose non-null key occurs more than ``more_than`` times.

    The counts are a partial/final aggregation; the rows are matched to the
    frequent keys with a left semi join, so only keys travel to the join.
    """
    keys = _cols(by)
    present = functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    frequent = (df.filter(present)
                  .groupBy(*keys).count().filter(F.col("count") > more_than).select(*keys))
    return df.join(frequent, on=keys, how="left_semi")


def ordered_join(label: Column, order: Sequence[Column], sep: str = ", ") -> Column:
    """Aggregate: ``label`` texts joined by ``sep`` in ``order`` (ascending); nulls skipped.

    Collects one small struct per label; use it after reducing to one row per
    label so a group holds only its distinct labels.
    """
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [label.alias("text")]
    items = F.sort_array(F.collect_list(F.when(label.isNotNull(), F.struct(*fields))))
    return F.array_join(F.transform(items, lambda s: s["text"]), sep)


def count_label(name: Column, count: Column) -> Column:
    """``name (count)`` text, null when the name is null."""
    return F.concat(name, F.lit(" ("), count.cast("string"), F.lit(")"))


def dominant_by(value: Column, label: Column) -> Column:
    """Aggregate: struct(label, value) of the row with the largest value,
    ties by label ascending with nulls last."""
    key = F.struct((-value).alias("neg"), label.isNull().alias("is_null"), label.alias("label"))
    return F.min_by(F.struct(label.alias("label"), value.alias("value")), key)


def first_vs_last_tenths(first: Column, last: Column) -> tuple[Column, Column]:
    """Change in tenths and its trend label for two rounded rates in tenths."""
    change = last - first
    trend = (F.when(last < first, F.lit("Improved"))
              .when(last > first, F.lit("Worsened"))
              .otherwise(F.lit("Stable")))
    return change, trend


__all__ = [
    "share_of_total", "top_n_per_group", "period_change", "next_period_change",
    "running_total", "conditional_counts", "keep_frequent_groups",
    "ordered_join", "count_label", "dominant_by", "first_vs_last_tenths",
    "rounded_tenths", "exact_percent",
]
