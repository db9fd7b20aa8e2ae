"""Catalog tables and SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_catalog_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A table of the session catalog, optionally qualified by database."""
    return spark.table(f"{database}.{table}" if database else table)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Registers each DataFrame as a temporary view under its name and runs ``sql`` on them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
