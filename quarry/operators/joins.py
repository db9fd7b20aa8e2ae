"""Joins against dimension tables and existence checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it provably has at most ``max_rows`` rows.

    The bound is checked by counting at most ``max_rows + 1`` rows, a small job on a small
    table. Beyond the bound the table is returned unmarked, and Spark chooses a shuffle
    join, revised at run time by adaptive execution (which also splits skewed partitions).
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Joins a large table with a dimension, broadcasting the dimension when it is small.

    A broadcast join leaves the large side where it is: no shuffle, and a hot key on the
    large side costs nothing extra.
    """
    return fact.join(bounded_broadcast(dim, max_rows), on, how)


def without_match(left: DataFrame, left_key: str, right: DataFrame, right_key: str, reduce_right: bool = True) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no ``right_key`` of ``right`` (NOT EXISTS).

    The right side is reduced to its distinct keys first. That aggregation is combined
    map-side and hash-partitioned on the key the anti join needs, so a key repeated on a
    third of the right rows shrinks to one row per task before it is shuffled. Where it is the
    left side that may have hot keys, set ``reduce_right`` to false: both sides then enter the
    join as plain shuffles, whose large partitions adaptive execution splits.
    """
    keys = right.select(F.col(right_key).alias("_key")).where(F.col("_key").isNotNull())
    keys = keys.distinct() if reduce_right else keys
    return left.join(keys, left[left_key] == keys["_key"], "left_anti")
