"""Aggregations that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[Column | str], name: str = "cnt") -> DataFrame:
    """Row count per simple or composite key, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by_group(
    df: DataFrame,
    group: Sequence[str],
    distinct: str,
    name: str,
    rows_name: str | None = None,
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Number of distinct ``distinct`` values per ``group``, in two balanced aggregations.

    Spark's own plan for ``count(DISTINCT x) GROUP BY g`` shuffles on ``g`` alone, which
    sends every distinct value of a hot group to a single task. Here the first aggregation
    shuffles on ``(g, x)``, which spreads a hot group over all tasks, and the second one is
    combined map-side down to one row per group and task before its small shuffle.

    ``rows_name`` also returns the number of input rows per group; ``extra`` holds
    ``(column, name)`` pairs summed per group as well.
    """
    first = [F.count(F.lit(1)).alias("_rows")] + [F.sum(c).alias(f"_sum_{n}") for c, n in extra]
    per_value = df.groupBy(*group, distinct).agg(*first)
    second = [F.count(F.col(distinct)).alias(name)]
    if rows_name:
        second.append(F.sum("_rows").alias(rows_name))
    second += [F.sum(f"_sum_{n}").alias(n) for _, n in extra]
    return per_value.groupBy(*group).agg(*second)
