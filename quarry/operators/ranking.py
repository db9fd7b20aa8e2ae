"""Top-k with and without ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def rank_at_most(
    df: DataFrame,
    measure: str,
    k: int,
    partition_by: Sequence[str] = (),
    rank_name: str = "rnk",
) -> DataFrame:
    """Rows whose rank by ``measure`` descending is ``k`` or better, ties kept.

    A row's rank is 1 plus the number of rows (in its partition) with a strictly greater
    measure; ``measure`` must not be null.

    With ``partition_by``, a window ranks each partition; Spark inserts a per-task group
    limit before the exchange, so each task sends on at most its top ``k`` rows plus ties.
    Without it, no single task ranks everything: the ``k`` largest measures are taken with a
    take-ordered (at most ``k`` values, read through a scalar subquery and sorted
    descending), and every row at least as large as the smallest of them is kept. Such a
    row's measure occurs in that list (any row with a strictly larger measure is among the
    top ``k``), so its rank is the position of the measure's first occurrence in the list.
    Ties at the boundary, however many, are kept in parallel.
    """
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
        return df.withColumn(rank_name, F.rank().over(window)).where(F.col(rank_name) <= k)
    top = (
        df.select(measure)
        .orderBy(F.col(measure).desc())
        .limit(k)
        .agg(F.sort_array(F.collect_list(measure), asc=False))
        .scalar()
    )
    value = F.col(measure)
    return df.where(value >= F.array_min(top)).withColumn(rank_name, F.array_position(top, value).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: each task keeps its own top ``k`` before merging."""
    return df.orderBy(*order).limit(k)


def values_at(df: DataFrame, group: str, measure: str, places: Sequence[int]) -> dict[tuple, object]:
    """The values that stand at ``places`` (from 1) when a group's values are sorted: ``{(group, place): value}``.

    No task sorts a whole group. Equal values are counted first; the counts are dealt out by
    range, and each range's total tells in which one a place falls. ``measure`` must not be null,
    and places beyond a group's size are left out.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(group, measure).agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange(group, measure).withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy(group, "part").agg(F.sum("n").alias("n")).orderBy(group, "part").collect()
    wanted, before, at = [], 0, None
    for row in totals:
        before, at = (before if row[group] == at else 0), row[group]
        wanted += [(at, row["part"], place, place - before) for place in places if before < place <= before + row["n"]]
        before += row["n"]
    if not wanted:
        return {}
    kind = df.schema[group].dataType.simpleString()
    looked_for = df.sparkSession.createDataFrame(wanted, f"{group} {kind}, part int, place long, rest long")
    within = Window.partitionBy(group, "part").orderBy(measure)
    running = ranges.join(F.broadcast(looked_for.select(group, "part").distinct()), [group, "part"], "left_semi").withColumn("upto", F.sum("n").over(within))
    inside = (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("n") < F.col("rest"))
    found = running.join(F.broadcast(looked_for), [group, "part"]).where(inside)
    return {(row[group], row["place"]): row[measure] for row in found.collect()}
