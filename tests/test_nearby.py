"""Points near each other, compared with checking every pair. All points are made up for the test."""

from __future__ import annotations

import random

import pytest

from quarry.operators.nearby import density_clusters, earlier_points_near


def made_up_points(seed: int, n: int = 400) -> list[tuple]:
    """Scattered points, a crowd in one cell, a crowd on one spot and some at the same time, around the origin."""
    pick, points = random.Random(seed), []
    for i in range(n):
        x, y = pick.randint(-400, 400), pick.randint(-400, 400)
        if i % 4 == 1:
            x, y = pick.randint(0, 30), pick.randint(-20, 20)
        elif i % 4 == 2:
            x, y = 7, -3
        points.append((i, "ab"[i % 7 == 0], x, y, pick.choice([0, 50, pick.randint(-300, 300)])))
    return points


@pytest.mark.parametrize("compared_singly", [4, 1000])
def test_earlier_points_near(spark, compared_singly):
    points = made_up_points(1)
    table = spark.createDataFrame(points, "id long, kind string, x long, y long, t long")
    found = dict(earlier_points_near(table, 50, 90, compared_singly).collect())
    near = lambda a, b: a[1] == b[1] and 0 < a[4] - b[4] <= 90 and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 2500
    expected = {a[0]: sum(near(a, b) for b in points) for a in points}
    assert found == {i: n for i, n in expected.items() if n}


@pytest.mark.parametrize(("distance", "crowd"), [(50, 5), (25, 3), (3, 2), (60, 1)])
def test_density_clusters(spark, distance, crowd):
    points = [p[:4] for p in made_up_points(2, 300)]
    table = spark.createDataFrame(points, "id long, kind string, x long, y long")
    near = {a: [b for b in points if a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= distance**2] for a in points}
    dense, expected, seen = {a for a in points if len(near[a]) >= crowd}, set(), set()
    for start in sorted(dense):
        if start in seen:
            continue
        cluster, ahead = {start}, [start]
        while ahead:
            new = {b for b in near[ahead.pop()] if b in dense} - cluster
            cluster |= new
            ahead += new
        seen |= cluster
        expected.add((start[0], start[1], len(cluster), len({b for a in cluster for b in near[a]})))
    assert {tuple(row) for row in density_clusters(table, distance, crowd).collect()} == expected


def test_no_points(spark):
    table = spark.createDataFrame([], "id long, kind string, x long, y long, t long")
    assert earlier_points_near(table, 50, 90).collect() == []
    assert density_clusters(table, 50, 5).collect() == []
