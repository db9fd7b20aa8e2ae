"""Readers for line-oriented text inputs.

Files are read as whole directories, split across tasks by Spark's file source. Readers
never load a file into the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str | Sequence[str], line_sep: str = "\n") -> DataFrame:
    """One row per line, column ``value``; a missing path fails the job.

    Lines end at ``line_sep`` only, so by default a carriage return stays part of its line.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", line_sep).text(paths)


def scan_text_with_source(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines with the file each came from: ``src_file``, ``line``."""
    return scan_text(spark, path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line")
    )


def scan_delimited_typed(
    spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ","
) -> DataFrame:
    """Headerless delimited records read under a fixed positional schema.

    Quotes carry no meaning, an empty field is null, and strings are kept exactly, a carriage
    return at the end of a line included. A record with the wrong number of fields, a blank
    line, or a value that does not convert fails the whole job.
    """
    options = {"sep": sep, "quote": "", "mode": "FAILFAST", "lineSep": "\n"}
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    width = F.size(F.split("value", re.escape(sep), -1))
    line = F.when(width == len(schema.fields), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(schema.fields)} fields: "), F.col("value")))
    )
    return scan_text(spark, path).select(F.inline(F.array(F.from_csv(line, fields, options))))


def scan_quoted_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    header_fields: Sequence[str] | None = None,
) -> DataFrame:
    """CSV files whose fields may be double-quoted, read by Spark's CSV parser.

    Inside quotes commas are data and a doubled quote is one quote. A quoted empty field is
    an empty string; an unquoted empty field, trailing ones included, and a field missing
    from a short line are null. When ``header_fields`` is given, every row equal to it is
    removed, wherever it occurs (a header repeated in the middle of a file included),
    rather than only each file's first.
    """
    paths = [path] if isinstance(path, str) else list(path)
    rows = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
    if header_fields is None:
        return rows
    is_header = F.lit(True)
    for field, name in zip(schema.fieldNames(), header_fields):
        is_header = is_header & (F.col(field) == F.lit(name))
    return rows.where(~is_header)


def fields_by_position(
    lines: DataFrame, fields: Sequence[tuple[str, int, str]], sep: str = ",", value: str = "value"
) -> DataFrame:
    """Picks fields by zero-based position from wider delimited lines and ignores the rest.

    ``fields`` holds ``(name, position, type)``; an empty field is null. Under ANSI mode, the
    default, a value that does not convert fails the job, as does a line too short to hold a
    requested field.
    """
    parts = F.split(F.col(value), sep, -1)
    cols = []
    for name, pos, typ in fields:
        raw = parts[pos]
        cols.append(F.when(raw == "", F.lit(None)).otherwise(raw).cast(typ).alias(name))
    return lines.select(*cols)


def scan_fields_by_position(
    spark: SparkSession,
    path: str | Sequence[str],
    fields: Sequence[tuple[str, int, str]],
    sep: str = ",",
) -> DataFrame:
    """Reads chosen positions from delimited text files of unknown width."""
    return fields_by_position(scan_text(spark, path), fields, sep)
