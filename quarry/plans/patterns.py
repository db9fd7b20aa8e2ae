"""Patterns in where and when incidents happen, and how their records changed.

All analyses take raw incident lines ``(src_file, line_no, line)`` or records split from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.nearby import density_clusters, earlier_points_near
from quarry.plans.incidents import valid_versions
from quarry.schemas import CRIME_HEADER
from quarry.sources.incidents import integer_or_null, record_lines, with_timestamps

# Coordinates are in feet: half a mile.
NEAR_DISTANCE = 2640
DAY_SECONDS = 24 * 60 * 60


def current_incidents(lines: DataFrame, header: str = CRIME_HEADER, **fields: Column) -> DataFrame:
    """``id``, ``date``, ``primary_type`` and ``fields`` of every incident, from its newest version.

    That is the valid record line with the greatest Updated On, ties going to the greatest
    ``(src_file, line_no)``. The maximum is combined map-side, so repeated lines stay cheap.
    """
    content = [F.col("ts").alias("date"), F.col("primary_type"), *[value.alias(name) for name, value in fields.items()]]
    version = F.max(F.struct("updated_ts", "src_file", "line_no", F.struct(*content).alias("content")))
    return valid_versions(lines, header).groupBy(F.col("_id").alias("id")).agg(version.alias("v")).select("id", "v.content.*")


def located_incidents(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Current incidents whose coordinates ``x`` and ``y`` are whole numbers."""
    found = current_incidents(lines, header, x=integer_or_null(F.col("x_coordinate")), y=integer_or_null(F.col("y_coordinate")))
    return found.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def near_repeat_incidents(lines: DataFrame, days: int = 14, distance: int = NEAR_DISTANCE, header: str = CRIME_HEADER) -> DataFrame:
    """For every located incident, the incidents of its type that happened nearby shortly before.

    ``earlier_nearby`` counts those strictly earlier, by ``days`` times 24 hours at most, and at
    most ``distance`` away in a straight line. A high count tells of a series.
    """
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("date"))
    incidents = located_incidents(lines, header).checkpoint()
    points = incidents.select("id", F.col("primary_type").alias("kind"), "x", "y", since.alias("t"))
    near = earlier_points_near(points, distance, days * DAY_SECONDS)
    counted = F.coalesce(F.col("near"), F.lit(0)).cast("bigint").alias("earlier_nearby")
    return incidents.join(near, "id", "left").select("id", "primary_type", "date", counted)


def incident_hotspots(lines: DataFrame, distance: int = NEAR_DISTANCE, crowd: int = 5, header: str = CRIME_HEADER) -> DataFrame:
    """Areas of any shape where incidents of one type lie densely together.

    An incident with ``crowd`` incidents of its type within ``distance``, itself included, is
    dense, and dense incidents within ``distance`` of each other share a hotspot. Returns the
    smallest id of its dense incidents, the type, the number of dense incidents and the number of
    incidents near any of them.
    """
    points = located_incidents(lines, header).select("id", F.col("primary_type").alias("kind"), "x", "y")
    found = density_clusters(points, distance, crowd)
    return found.select(F.col("cluster").alias("hotspot_id"), F.col("kind").alias("primary_type"), "dense", F.col("members").alias("incidents"))


def incident_surges(lines: DataFrame, weeks: int = 8, least: int = 5, deviations: int = 3, header: str = CRIME_HEADER) -> DataFrame:
    """Weeks with far more incidents of a type than usual.

    Weeks start on Monday. ``usual`` is the mean count of the ``weeks`` before, weeks without any
    incident of the type included. A week is listed when ``weeks`` weeks of data lie before it and
    its count is at least ``least`` and more than ``deviations`` standard deviations above usual,
    which is decided in whole numbers.
    """
    week = F.date_trunc("WEEK", "date").cast("date")
    counts = current_incidents(lines, header).groupBy("primary_type", week.alias("week_start")).agg(F.count(F.lit(1)).alias("cnt"))
    first = counts.agg(F.min("week_start")).scalar()
    number = F.call_function("div", F.datediff("week_start", F.lit("1970-01-05").cast("date")), F.lit(7))
    # Weeks without incidents have no row and add nothing to the sums.
    before = Window.partitionBy("primary_type").orderBy("number").rangeBetween(-weeks, -1)
    whole = F.col("cnt").cast("decimal(18,0)")
    total, squares = F.coalesce(F.sum(whole).over(before), F.lit(0)), F.coalesce(F.sum(whole * whole).over(before), F.lit(0))
    summed = counts.withColumn("number", number).select("*", total.cast("decimal(18,0)").alias("total"), squares.cast("decimal(36,0)").alias("squares"))
    above = weeks * F.col("cnt") - F.col("total")
    unusual = (above > 0) & (above * above > deviations**2 * (weeks * F.col("squares") - F.col("total") * F.col("total")))
    enough = F.datediff("week_start", first) >= 7 * weeks
    return summed.where(enough & (F.col("cnt") >= least) & unusual).select("primary_type", "week_start", "cnt", (F.col("total").cast("double") / weeks).alias("usual"))


def incident_history(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Which primary type and arrest state every incident had from when to when.

    An incident's lines are ordered by Updated On; of lines sharing one, that with the greatest
    ``(src_file, line_no)`` counts. A period lasts until type or arrest state change, and the last
    one has no end, so periods leave no gap. Repeated lines are dropped map-side.
    """
    records = with_timestamps(record_lines(lines, header), date=False, ident="id")
    arrest = F.when(F.col("arrest") == "true", True).when(F.col("arrest") == "false", False)
    state = F.struct("primary_type", arrest.alias("arrest"))
    versions = (
        records.where(F.col("_id").isNotNull() & F.col("updated_ts").isNotNull())
        .groupBy(F.col("_id").alias("id"), F.col("updated_ts").alias("valid_from"))
        .agg(F.max(F.struct("src_file", "line_no", state.alias("state"))).alias("v"))
        .select("id", "valid_from", F.col("v.state").alias("state"))
    )
    order = Window.partitionBy("id").orderBy("valid_from")
    starts = versions.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("id", "state.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
