"""Incident export lines turned into records.

Raw lines arrive as ``(src_file, line_no, line)``. A *record line* is a line other than the
header text that splits into exactly 22 CSV fields. Spark's CSV parser splits every line
and a pattern check rules out lines with stray or unbalanced quotes. Parsed
values come out of one-element generators, so filters on them are not pushed below with
the parsing inlined and evaluated a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.csv import csv_field, csv_fields_cover, csv_is_record, csv_raw_fields
from quarry.functions.dates import parse_us_timestamp
from quarry.schemas import CRIME_COLUMNS, CRIME_FIELDS, CRIME_HEADER
from quarry.sources.text import scan_quoted_csv

N_FIELDS = len(CRIME_FIELDS)
_INTEGER = r"\A[+-]?[0-9]+\z"


def drop_header_exact(lines: DataFrame, header: str = CRIME_HEADER, line: str = "line") -> DataFrame:
    """Removes every line equal to ``header``, wherever it occurs in a file."""
    return lines.where(F.col(line) != F.lit(header))


def drop_header_prefix(lines: DataFrame, prefix: str = "ID", line: str = "line") -> DataFrame:
    """Removes every line starting with ``prefix``; short and empty lines are kept."""
    return lines.where(~F.col(line).startswith(F.lit(prefix)))


# Spark's CSV parser reads each line: double quotes enclose fields and a doubled quote
# inside them is one quote; leading and trailing spaces are kept. A line with more or fewer
# than 22 fields is flagged in ``_malformed``.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}
_FIELDS_DDL = ", ".join(f"`{c}` string" for c in CRIME_COLUMNS) + ", `_malformed` string"


def _split_fields(lines: DataFrame, line: str, keep: tuple[str, ...], strict: bool = False) -> DataFrame:
    """The 22 fields of every line plus ``_ok``: the line is a well-formed 22-field record.

    The splitting runs once per line, inside a one-element generator, so filters on its
    output are not pushed below it with the parsing inlined. Spark's CSV parser splits the
    line; it is well-formed when it is not empty and made of exactly 22 fields, with quotes
    only around whole fields. With ``strict`` a regular expression does the splitting too,
    which gives the same records several times slower.
    """
    text = F.col(line)
    if strict:
        split = lines.select(*keep, line, F.explode(F.array(csv_raw_fields(text))).alias("_raw"))
        raw = F.col("_raw")
        ok = (F.size(raw) == N_FIELDS) & csv_fields_cover(raw, text)
        fields = [F.coalesce(csv_field(raw, i), F.lit("")).alias(c) for i, c in enumerate(CRIME_COLUMNS)]
        return split.select(*keep, line, ok.alias("_ok"), *fields)
    parsed = F.from_csv(text, _FIELDS_DDL, _CSV_OPTIONS)
    split = lines.select(*keep, line, F.inline(F.array(parsed)))
    ok = (F.col(line) != "") & csv_is_record(F.col(line), N_FIELDS) & F.col("_malformed").isNull()
    return split.select(*keep, line, ok.alias("_ok"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CRIME_COLUMNS])


def record_lines(
    lines: DataFrame,
    header: str = CRIME_HEADER,
    keep: tuple[str, ...] = ("src_file", "line_no"),
    line: str = "line",
    strict: bool = False,
) -> DataFrame:
    """Record lines with their 22 fields as unquoted strings named in snake case.

    Keeps those ``keep`` columns the input has, in front. Empty fields stay empty strings.
    ``strict`` splits by a regular expression (see ``_split_fields``).
    Input that is already split (it has the 22 field columns and no ``line`` column, as
    written by the split-incidents program) passes through, so every analysis runs on raw
    lines and on records split once alike.
    """
    keep = tuple(c for c in keep if c in lines.columns)
    if line not in lines.columns and set(CRIME_COLUMNS) <= set(lines.columns):
        return lines.select(*keep, *CRIME_COLUMNS)
    split = _split_fields(drop_header_exact(lines, header, line), line, tuple(c for c in keep if c != line), strict)
    return split.where(F.col("_ok")).select(*keep, *CRIME_COLUMNS)


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident export files read with Spark's CSV parser: the 22 fields as strings.

    A quicker alternative to splitting raw lines when the exports are known to be
    well-formed. Empty fields are empty strings, as in ``record_lines``; it does not check
    field counts or quotes (a short line reads as if its missing fields were empty), which
    ``record_lines`` and ``rejected_lines`` do.
    """
    schema = StructType([StructField(c, StringType()) for c in CRIME_COLUMNS])
    rows = scan_quoted_csv(spark, path, schema, CRIME_FIELDS)
    return rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CRIME_COLUMNS])


def integer_or_null(text: Column) -> Column:
    """A 64-bit integer written in decimal digits, null for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def with_timestamps(records: DataFrame, date: bool = True, updated: bool = True, ident: str | None = None) -> DataFrame:
    """Adds ``ts`` (from Date) and/or ``updated_ts`` (from Updated On), null where unreadable,
    and ``_id`` (the integer in column ``ident``) when ``ident`` is given.

    The values come out of a one-element generator, like the split fields, so a filter on
    them is not pushed below it with the parsing inlined and run a second time.
    """
    parsed = []
    if date:
        parsed.append(parse_us_timestamp(F.col("date")).alias("ts"))
    if updated:
        parsed.append(parse_us_timestamp(F.col("updated_on")).alias("updated_ts"))
    if ident:
        parsed.append(integer_or_null(F.col(ident)).alias("_id"))
    return records.select("*", F.inline(F.array(F.struct(*parsed))))


def dated_records(records: DataFrame) -> DataFrame:
    """Record lines whose Date and Updated On both parse; adds ``ts`` and ``updated_ts``."""
    return with_timestamps(records).where(F.col("ts").isNotNull() & F.col("updated_ts").isNotNull())


def _empty_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _boolean(c: str) -> Column:
    return F.when(F.col(c) == "true", F.lit(True)).when(F.col(c) == "false", F.lit(False))


def _typed(c: str, typ: str) -> Column:
    text = _empty_to_null(c)
    if typ in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(typ))
    return text.try_cast(typ)


def _place(lines: DataFrame) -> tuple[str, ...]:
    """The columns that tell where a line comes from, as far as ``lines`` has them."""
    return tuple(c for c in ("src_file", "line_no") if c in lines.columns)


def typed_records(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Valid incident records as typed columns, behind ``src_file`` and ``line_no`` where the lines have them.

    A valid record has an integer ID and Date and Updated On in ``MM/dd/yyyy hh:mm:ss AM``.
    Empty fields are null; other values that fail to convert are null.
    """
    recs = with_timestamps(record_lines(lines, header), ident="id")
    recs = recs.where(F.col("ts").isNotNull() & F.col("updated_ts").isNotNull() & F.col("_id").isNotNull())
    ints = {"ward": "int", "community_area": "int", "x_coordinate": "bigint", "y_coordinate": "bigint", "year": "int"}
    doubles = {"latitude", "longitude"}
    cols = []
    for name in CRIME_COLUMNS:
        if name == "id":
            c = F.col("_id")
        elif name == "date":
            c = F.col("ts")
        elif name == "updated_on":
            c = F.col("updated_ts")
        elif name in ("arrest", "domestic"):
            c = _boolean(name)
        elif name in ints:
            c = _typed(name, ints[name])
        elif name in doubles:
            c = _typed(name, "double")
        else:
            c = _empty_to_null(name)
        cols.append(c.alias(name))
    return recs.select(*_place(lines), *cols)


def rejected_lines(lines: DataFrame, header: str = CRIME_HEADER) -> DataFrame:
    """Lines that are neither the header nor a valid record, with the first failed check.

    Reasons, checked in this order: ``empty`` (the empty string), ``fields`` (not exactly 22
    CSV fields, unbalanced quotes included), ``value`` (ID not an integer, or Date or Updated
    On not in ``MM/dd/yyyy hh:mm:ss AM``).
    """
    fields = _split_fields(drop_header_exact(lines, header), "line", _place(lines))
    checked = with_timestamps(fields, ident="id")
    bad_value = F.col("_id").isNull() | F.col("ts").isNull() | F.col("updated_ts").isNull()
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(~F.col("_ok"), F.lit("fields"))
        .when(bad_value, F.lit("value"))
    )
    return checked.select(*_place(lines), "line", reason.alias("reason")).where(F.col("reason").isNotNull())
