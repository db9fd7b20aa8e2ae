"""Reading the typed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base>/<name>.parquet``.

    Only the columns and rows a query uses are read: Catalyst prunes the projection and
    pushes filters into the Parquet scan.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
