"""Writers for reports: delimited text, row text, gzip, JSON lines and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.functions.render import bracketed, delimited

OVERWRITE = "overwrite"
FAIL_IF_EXISTS = "errorifexists"


def _qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path: its file system, the working folder before a relative path, no detours."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    address = system.makeQualified(found).toUri().normalize()
    return f"{address.getScheme()}://{address.getAuthority() or ''}{address.getPath()}".rstrip("/")


def refuse_overwriting_inputs(spark: SparkSession, path: str, inputs: Sequence[str]) -> None:
    """Raises when replacing ``path`` would delete one of the paths that a job reads, or a part of one."""
    target = _qualified(spark, path) + "/"
    for source in inputs:
        held = _qualified(spark, source) + "/"
        if held.startswith(target) or target.startswith(held):
            raise ValueError(f"refusing to replace {path}: the job reads {source}")


def _single(df: DataFrame, single_file: bool) -> DataFrame:
    # After a sort, coalescing keeps the order: the sorted partitions are read one after another.
    return df.coalesce(1) if single_file else df


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = FAIL_IF_EXISTS,
    compression: str | None = None,
    single_file: bool = False,
    inputs: Sequence[str] = (),
) -> None:
    """Writes a one-column string DataFrame as text, one line per row.

    Name the paths that ``lines`` reads in ``inputs``, so that overwriting can't delete them.
    """
    if mode == OVERWRITE:
        refuse_overwriting_inputs(lines.sparkSession, path, inputs)
    writer = _single(lines, single_file).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str,
    columns: Sequence[Column | str] | None = None,
    mode: str = FAIL_IF_EXISTS,
    compression: str | None = None,
    single_file: bool = False,
) -> None:
    """Fields joined by ``sep``, no header and no quoting; missing values written ``null``."""
    cols = list(columns) if columns is not None else df.columns
    write_lines(df.select(delimited(cols, sep).alias("value")), path, mode, compression, single_file)


def write_row_text(df: DataFrame, path: str, mode: str = OVERWRITE, inputs: Sequence[str] = ()) -> None:
    """Each row written as ``[a,b]``."""
    write_lines(df.select(bracketed(df.columns).alias("value")), path, mode, inputs=inputs)


def write_json_lines(
    df: DataFrame, path: str, mode: str = FAIL_IF_EXISTS, single_file: bool = False, inputs: Sequence[str] = ()
) -> None:
    """One JSON object per line, uncompressed."""
    if mode == OVERWRITE:
        refuse_overwriting_inputs(df.sparkSession, path, inputs)
    _single(df, single_file).write.mode(mode).option("compression", "none").json(path)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replaces every row of an existing catalog table, matching columns by position."""
    df.write.insertInto(table, overwrite=True)

