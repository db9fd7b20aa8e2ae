"""Counting and clustering points in the plane by their distance from each other.

Points are laid into square cells, so that only points of neighbouring cells are compared. A
place where a large share of all points lies close together would still make nearly all of them
pairs; each operator therefore settles crowded cells as a whole wherever geometry allows it.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import settled_stars
from quarry.operators.joins import bounded_broadcast
from quarry.session import checkpoint_dir

# Points of a box that are still compared one by one with each point looking into it.
COMPARED_SINGLY = 1_000


def _floor_div(value: Column, size: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size))


def _cell(value: Column, size: int, level: int = 0) -> Column:
    """Number of the cell that holds ``value``; cells have ``size``, halved ``level`` times."""
    part = F.call_function("div", F.pmod(value, F.lit(size)) * (1 << level), F.lit(size))
    return _floor_div(value, size) * (1 << level) + part


def _squared(a: Column, b: Column) -> Column:
    return a * a + b * b


def _gap(value: str, least: str, most: str) -> tuple[Column, Column]:
    """Least and greatest difference between ``value`` and anything from ``least`` to ``most``."""
    below, above = F.col(least) - F.col(value), F.col(value) - F.col(most)
    return F.greatest(below, above, F.lit(0)), F.greatest(F.col(value) - F.col(least), F.col(most) - F.col(value))


def earlier_points_near(points: DataFrame, distance: int, seconds: int, compared_singly: int = COMPARED_SINGLY) -> DataFrame:
    """For each point, how many others of its kind lie near it and a little before it: ``id, near``.

    ``points`` has a unique ``id``, ``kind``, whole-number coordinates ``x`` and ``y`` and a time
    ``t`` in seconds. Counted are points of the same kind at most ``distance`` away in a straight
    line whose time is earlier, by ``seconds`` at most. Points without any are left out.

    Space and time are cut into boxes of ``distance`` by ``distance`` by ``seconds``; a point looks
    into the 18 boxes that can hold such others and is compared with the points there. A box with
    more than ``compared_singly`` points is treated as a whole: it is counted or passed over if
    all its points lie on one side of the limits, and else cut into eight smaller boxes, which are
    looked at in the same way. So the work grows with the points and not with their square, also
    where a third of them share a place.
    """
    checkpoint_dir(points.sparkSession)
    points = points.select("id", "kind", "x", "y", "t").checkpoint()
    box = ["kind", "bx", "by", "bt"]

    def boxed(level: int) -> DataFrame:
        cells = {"bx": _cell(F.col("x"), distance, level), "by": _cell(F.col("y"), distance, level), "bt": _cell(F.col("t"), seconds, level)}
        return points.withColumns(cells)

    around = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip(("i", "j", "k"), step)]) for step in product((-1, 0, 1), (-1, 0, 1), (-1, 0))])
    looking = boxed(0).select("*", F.inline(around))
    looking = looking.select("id", "kind", "x", "y", "t", (F.col("bx") + F.col("i")).alias("bx"), (F.col("by") + F.col("j")).alias("by"), (F.col("bt") + F.col("k")).alias("bt"))
    halves = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip(("i", "j", "k"), step)]) for step in product((0, 1), repeat=3)])
    found, level = [], 0
    while True:
        extent = [f(c).alias(f"{name}_{c}") for c in "xyt" for name, f in (("least", F.min), ("most", F.max))]
        crowded = boxed(level).groupBy(*box).agg(F.count(F.lit(1)).alias("n"), *extent).where(F.col("n") > compared_singly).checkpoint()
        last = crowded.isEmpty()
        if not last:
            looking = looking.join(bounded_broadcast(crowded), box, "left").checkpoint()
        single = (looking if last else looking.where(F.col("n").isNull())).select("id", "x", "y", "t", *box)
        others = boxed(level).select(*box, F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("t").alias("ot"))
        earlier = (F.col("ot") < F.col("t")) & (F.col("ot") >= F.col("t") - seconds)
        near = _squared(F.col("ox") - F.col("x"), F.col("oy") - F.col("y")) <= distance * distance
        found.append(single.join(others, box).where(earlier & near).groupBy("id").agg(F.count(F.lit(1)).alias("near")))
        if last:
            break
        (least_x, most_x), (least_y, most_y) = _gap("x", "least_x", "most_x"), _gap("y", "least_y", "most_y")
        outside = (F.col("most_t") < F.col("t") - seconds) | (F.col("least_t") >= F.col("t")) | (_squared(least_x, least_y) > distance * distance)
        inside = (F.col("least_t") >= F.col("t") - seconds) & (F.col("most_t") < F.col("t")) & (_squared(most_x, most_y) <= distance * distance)
        whole = looking.where(F.col("n").isNotNull() & ~outside)
        found.append(whole.where(inside).groupBy("id").agg(F.sum("n").alias("near")))
        smaller = [(F.col(c) * 2 + F.col(step)).alias(c) for c, step in zip(("bx", "by", "bt"), "ijk")]
        looking = whole.where(~inside).select("id", "kind", "x", "y", "t", "bx", "by", "bt", F.inline(halves)).select("id", "kind", "x", "y", "t", *smaller).checkpoint()
        level += 1
        if looking.isEmpty():
            break
    if len(found) == 1:
        return found[0]
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(F.sum("near").alias("near"))


def _steps(distance: int, side: int) -> list[tuple[int, int]]:
    """Differences of two cells' places for which points of theirs can be at most ``distance`` apart."""
    least = lambda i: 0 if i == 0 else (abs(i) - 1) * side + 1
    reach = range(-(distance // side) - 1, distance // side + 2)
    return [(i, j) for i in reach for j in reach if least(i) ** 2 + least(j) ** 2 <= distance**2]


def density_clusters(points: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Areas where points of one kind lie densely together: ``cluster, kind, dense, members``.

    ``points`` has a unique ``id``, ``kind`` and whole-number coordinates ``x`` and ``y``. Two
    points of a kind are near each other at ``distance`` or less. A point is dense if ``crowd`` or
    more points, itself included, are near it. Dense points near each other belong to one cluster,
    transitively; ``cluster`` is their smallest id, ``dense`` their number and ``members`` the
    number of points near any of them.

    Cells are so small that all points of one are near each other. A cell with ``crowd`` points is
    therefore dense throughout, and only the few points of the other cells are compared with their
    surroundings. To see whether two cells are linked it is enough to compare, in each row of one
    and of the other, the points that face each other, so their number is bounded by the length of
    a cell's side. No step grows with the square of a cell's points.
    """
    checkpoint_dir(points.sparkSession)
    side, cell = isqrt(distance * distance // 2) + 1, ["kind", "cx", "cy"]
    steps = _steps(distance, side)
    near = lambda: _squared(F.col("ox") - F.col("x"), F.col("oy") - F.col("y")) <= distance * distance
    renamed = lambda df, **names: df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])

    def moved(df: DataFrame, some: list[tuple[int, int]]) -> DataFrame:
        """``df`` once for each of ``some`` steps, in the cell that lies there."""
        around = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in some]))
        return df.select("*", around).withColumns({"cx": F.col("cx") + F.col("i"), "cy": F.col("cy") + F.col("j")}).drop("i", "j")

    points = points.select("id", "kind", "x", "y", _cell(F.col("x"), side).alias("cx"), _cell(F.col("y"), side).alias("cy")).checkpoint()
    sizes = points.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    sparse = points.join(sizes.where(F.col("n") < crowd).drop("n"), cell).select(*points.columns).checkpoint()
    places = points.select(*cell, F.col("x").alias("ox"), F.col("y").alias("oy"))
    surrounded = moved(sparse, steps).join(places, cell).where(near()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= crowd)
    others = sparse.join(surrounded, "id", "left_anti").checkpoint()
    dense = points.join(others.select("id"), "id", "left_anti")
    nodes = dense.groupBy(*cell).agg(F.min("id").alias("node"))
    dense = dense.join(nodes, cell).select("node", *points.columns).checkpoint()

    def links(row: str, across: str, some: list[tuple[int, int]]) -> DataFrame:
        """Pairs of cells with dense points near each other; the second lies further on ``across``."""
        here = moved(dense.groupBy("node", *cell, row).agg(F.max(across).alias(across)), some)
        there = renamed(dense.groupBy("node", *cell, row).agg(F.min(across).alias(across)), node="other", x="ox", y="oy")
        return here.join(there, cell).where(near()).select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()

    beside = links("y", "x", [(i, j) for i, j in steps if i > 0])
    above = links("x", "y", [(i, j) for i, j in steps if i == 0 and j > 0])
    stars = settled_stars(beside.unionByName(above)).select(F.col("a").alias("node"), F.col("b").alias("centre"))
    clustered = dense.join(stars, "node", "left").withColumn("cluster", F.coalesce("centre", "node")).checkpoint()
    edge = moved(others, steps).join(clustered.select("cluster", *cell, F.col("x").alias("ox"), F.col("y").alias("oy")), cell)
    edge = edge.where(near()).select("cluster", "id").distinct().groupBy("cluster").agg(F.count(F.lit(1)).alias("edge"))
    totals = clustered.groupBy("cluster", "kind").agg(F.count(F.lit(1)).alias("dense"))
    return totals.join(edge, "cluster", "left").select("cluster", "kind", "dense", (F.col("dense") + F.coalesce("edge", F.lit(0))).alias("members"))
