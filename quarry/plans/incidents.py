"""Incident analyses over raw export lines ``(src_file, line_no, line)``.

Every analysis starts from the record lines: lines other than the header text that split
into exactly 22 CSV fields. Analyses that place incidents in time also require Date (and,
where stated, Updated On) in ``MM/dd/yyyy hh:mm:ss AM``. Counts include exact repeats and
republished versions of one incident unless an analysis says otherwise.

All grouping is on small keys (type, month, location) and is combined map-side, so a type
holding a large share of the incidents costs one row per task before the shuffle. Rankings
prune to the top ``k`` rows per task before they meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import month_key_from_us_date, year_month
from quarry.operators.ranking import rank_at_most, top_k
from quarry.schemas import CRIME_COLUMNS, CRIME_FIELDS, CRIME_HEADER
from quarry.sources.incidents import dated_records, integer_or_null, record_lines, with_timestamps

# The location the residence reports look at, and how many ranks they keep.
RESIDENCE = "RESIDENCE"


def _count(name: str = "cnt") -> Column:
    return F.count(F.lit(1)).alias(name)


def _flag_count(column: str, name: str) -> Column:
    return F.count(F.when(F.col(column) == "true", F.lit(1))).alias(name)


def _upper_trimmed(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def monthly_crime_counts(lines: DataFrame, header: str = CRIME_HEADER, sort: bool = True) -> DataFrame:
    """Incidents per month key (cut from the Date text) and primary type.

    Ordered by month ascending, count descending, then type, unless ``sort`` is false.
    """
    counts = (
        record_lines(lines, header)
        .groupBy(month_key_from_us_date(F.col("date")).alias("crime_month"), F.col("primary_type").alias("crime_type"))
        .agg(_count("crime_count"))
        .select("crime_month", "crime_count", "crime_type")
    )
    if not sort:
        return counts
    return counts.orderBy(F.col("crime_month").asc(), F.col("crime_count").desc(), F.col("crime_type").asc())


def _lines_with(lines: DataFrame, value: str) -> DataFrame:
    """Lines that contain ``value`` as a field would hold it, with quotes doubled.

    Finding a text is far cheaper than splitting a line, so analyses of one value split only
    these lines. Records that are split already pass through.
    """
    if "line" not in lines.columns:
        return lines
    return lines.where(F.contains("line", F.replace(F.lit(value), F.lit('"'), F.lit('""'))))


def type_counts_at(lines: DataFrame, location: str = RESIDENCE, header: str = CRIME_HEADER) -> DataFrame:
    """Record lines at exactly ``location`` counted per primary type: ``crime_type, cnt``."""
    return (
        record_lines(_lines_with(lines, location), header)
        .where(F.col("location_description") == F.lit(location))
        .groupBy(F.col("primary_type").alias("crime_type"))
        .agg(_count())
    )


def top_crime_types_ranked(
    lines: DataFrame, location: str = RESIDENCE, k: int = 3, header: str = CRIME_HEADER
) -> DataFrame:
    """Primary types whose count at ``location`` ranks ``k`` or better; ties kept."""
    ranked = rank_at_most(type_counts_at(lines, location, header), "cnt", k)
    return ranked.select("crime_type", "cnt").orderBy(F.col("cnt").desc(), F.col("crime_type").asc())


def top_crime_types_limit(
    lines: DataFrame, location: str = RESIDENCE, k: int = 3, header: str = CRIME_HEADER
) -> DataFrame:
    """The ``k`` most frequent primary types at ``location``, ties broken by type name."""
    return top_k(type_counts_at(lines, location, header), [F.col("cnt").desc(), F.col("crime_type").asc()], k)


# Fields of an incident version, ordering key first: Updated On, then file and line.
VERSION_FIELDS = ["updated_on", "src_file", "line_ref", "date", "primary_type", "location_description", "arrest"]
LATEST_COLUMNS = ["id", "date", "primary_type", "location_description", "arrest", "updated_on", "versions"]


def _arrest(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def newest_versions(records: DataFrame, line_ref: Column) -> DataFrame:
    """Per incident id: the fields of its newest version and the number of versions.

    ``records`` are dated record lines with an integer ``_id``; ``line_ref`` orders lines
    within a file when Updated On ties. The newest version is a struct maximum, which
    combines map-side like any maximum, so an incident republished many times stays cheap.
    """
    version = F.struct(
        F.col("updated_ts").alias("updated_on"),
        F.col("src_file"),
        line_ref.alias("line_ref"),
        F.col("ts").alias("date"),
        F.col("primary_type"),
        F.col("location_description"),
        _arrest(F.col("arrest")).alias("arrest"),
    )
    return (
        records.groupBy(F.col("_id").alias("id"))
        .agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("versions"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS], "versions")
    )


def line_number_ref(line_no: Column) -> Column:
    """A line number as text that sorts like the number."""
    return F.lpad(line_no.cast("string"), 10, "0")


def valid_versions(lines: DataFrame, header: str = CRIME_HEADER, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Record lines with an integer ID and both dates readable, with ``_id``, ``ts``, ``updated_ts``."""
    recs = with_timestamps(record_lines(lines, header, keep=keep), ident="id")
    return recs.where(F.col("ts").isNotNull() & F.col("updated_ts").isNotNull() & F.col("_id").isNotNull())


def latest_crime_records(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """The current version of every incident and how many versions it has.

    The current version is the valid record line with the greatest Updated On, ties going to
    the greatest ``(src_file, line_no)``.
    """
    versions = newest_versions(valid_versions(lines, header), line_number_ref(F.col("line_no")))
    return versions.select(*LATEST_COLUMNS)


def monthly_crime_counts_by_location(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents per month of occurrence (``yyyyMM``) and location description."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(year_month(F.col("ts")).alias("crime_month"), F.col("location_description").alias("location"))
        .agg(_count("crime_count"))
    )


def crime_type_location_counts(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents per (location description, primary type)."""
    return (
        record_lines(lines, header)
        .groupBy(F.col("location_description").alias("location"), F.col("primary_type").alias("crime_type"))
        .agg(_count())
    )


def top_crime_types_per_location(lines: DataFrame, k: int = 3, header: str = CRIME_HEADER) -> DataFrame:
    """For every location, the primary types ranking ``k`` or better by count; ties kept."""
    return rank_at_most(crime_type_location_counts(lines, header), "cnt", k, ["location"])


def yearly_crime_counts(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents and arrests per calendar year of occurrence."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(F.year("ts").alias("year"))
        .agg(_count("crime_count"), _flag_count("arrest", "arrests"))
    )


def arrest_counts_by_type(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents, arrests and the arrest share per primary type."""
    return (
        record_lines(lines, header)
        .groupBy(F.col("primary_type").alias("crime_type"))
        .agg(_count("crime_count"), _flag_count("arrest", "arrests"))
        .withColumn("arrest_share", F.col("arrests").cast("double") / F.col("crime_count").cast("double"))
    )


def crime_counts_by_district_month(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents per police district (as written) and month of occurrence."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(F.col("district"), year_month(F.col("ts")).alias("crime_month"))
        .agg(_count("crime_count"))
    )


def crime_daily_counts(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents per calendar day of occurrence and primary type."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(F.to_date("ts").alias("crime_day"), F.col("primary_type").alias("crime_type"))
        .agg(_count("crime_count"))
    )


def crime_hour_counts(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents and arrests per hour of the day of occurrence, 0-23."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(F.hour("ts").alias("hour"))
        .agg(_count("crime_count"), _flag_count("arrest", "arrests"))
    )


def crime_type_counts_normalized(
    lines: DataFrame, location: str = RESIDENCE, k: int = 3, header: str = CRIME_HEADER
) -> DataFrame:
    """Top primary types at a location, location and type compared without case or outer spaces."""
    target = _upper_trimmed(F.lit(location))
    counts = (
        record_lines(lines, header)
        .where(_upper_trimmed(F.col("location_description")) == target)
        .groupBy(_upper_trimmed(F.col("primary_type")).alias("crime_type"))
        .agg(_count())
    )
    return rank_at_most(counts, "cnt", k)


def crime_field_completeness(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """For each of the 22 fields, how many record lines fill it, in one pass over the lines."""
    filled = [F.count(F.when(F.col(c) != "", F.lit(1))).alias(f"f{i}") for i, c in enumerate(CRIME_COLUMNS)]
    totals = record_lines(lines, header).agg(_count("total"), *filled)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.lit(i + 1).alias("position"), F.col(f"f{i}").alias("filled"))
                for i, name in enumerate(CRIME_FIELDS)
            ]
        )
    ).alias("r")
    return totals.select(rows, "total").select("r.field", "r.position", "r.filled", "total")


def late_crime_updates(lines: DataFrame, days: int = 365, header: str = CRIME_HEADER) -> DataFrame:
    """Record lines updated more than ``days`` × 24 hours after the incident happened."""
    recs = dated_records(record_lines(lines, header))
    late = F.col("updated_ts") > F.col("ts") + F.make_dt_interval(days=F.lit(days))
    return recs.where(late).select(
        "src_file",
        "line_no",
        integer_or_null(F.col("id")).alias("id"),
        F.col("ts").alias("date"),
        F.col("updated_ts").alias("updated_on"),
        F.timestamp_diff("DAY", F.col("ts"), F.col("updated_ts")).cast("int").alias("lag_days"),
    )


def domestic_crime_monthly(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Per month of occurrence, all incidents and the domestic ones."""
    return (
        dated_records(record_lines(lines, header))
        .groupBy(year_month(F.col("ts")).alias("crime_month"))
        .agg(_count("crime_count"), _flag_count("domestic", "domestic"))
    )


def crime_description_counts(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents per primary type and description."""
    return (
        record_lines(lines, header)
        .groupBy(F.col("primary_type").alias("crime_type"), F.col("description"))
        .agg(_count())
    )


def top_crime_blocks(lines: DataFrame, k: int = 10, header: str = CRIME_HEADER) -> DataFrame:
    """Per year of occurrence, the blocks ranking ``k`` or better by incidents; ties kept."""
    counts = (
        with_timestamps(record_lines(lines, header), updated=False)
        .where(F.col("ts").isNotNull())
        .groupBy(F.year("ts").alias("year"), F.col("block"))
        .agg(_count())
    )
    return rank_at_most(counts, "cnt", k, ["year"])


def incident_reclassifications(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Incidents whose primary type differs between their published versions.

    Versions are ordered by Updated On, then ``(src_file, line_no)``. A group has two or
    more distinct types exactly when its smallest and largest type differ.
    """
    recs = with_timestamps(record_lines(lines, header), date=False, ident="id").where(
        F.col("_id").isNotNull() & F.col("updated_ts").isNotNull()
    )
    order = F.struct(F.col("updated_ts"), F.col("src_file"), F.col("line_no"), F.col("primary_type"))
    return (
        recs.groupBy(F.col("_id").alias("id"))
        .agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.min("primary_type").alias("lo"),
            F.max("primary_type").alias("hi"),
            _count("versions"),
        )
        .where(F.col("lo") != F.col("hi"))
        .select(
            "id",
            F.col("first.primary_type").alias("first_type"),
            F.col("last.primary_type").alias("last_type"),
            "versions",
        )
    )
