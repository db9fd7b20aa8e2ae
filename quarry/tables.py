"""Derived tables, built from a folder of tables and written to the catalog.

Each function takes ``(spark, base)`` like those of ``quarry.reports`` and the name of the table to
write, and returns that table. Without a name it makes up a new one. An existing table is never
replaced.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import facts, patterns, text
from quarry.sources.tables import read_table


def _written(rows: DataFrame, table: str) -> DataFrame:
    rows.write.saveAsTable(table)
    return rows.sparkSession.table(table)


def _new_name(kind: str) -> str:
    return f"{kind}_{uuid.uuid4().hex}"


def incident_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Which primary type and arrest state every incident had from when to when."""
    return _written(patterns.incident_history(read_table(spark, base, "crime_lines")), table or _new_name("incident_history"))


def text_search_index(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The files and lines that contain each word, sorted by word so that a lookup reads few row groups."""
    index = text.search_index(read_table(spark, base, "text_lines"))
    ordered = index.repartitionByRange("word", "src_file").sortWithinPartitions("word", "src_file")
    return _written(ordered, table or _new_name("text_search_index"))


def sales_facts(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """One typed row for each good order item; the others go to ``<table>_rejected`` with a reason."""
    table = table or _new_name("sales_facts")
    judged = facts.judged_items(*[read_table(spark, base, name) for name in ("shop_orders", "order_items", "products", "categories")])
    judged = judged.persist(StorageLevel.DISK_ONLY)
    try:
        _written(judged.where(F.col("reason").isNotNull()).select("order_item_id", "reason"), f"{table}_rejected")
        return _written(judged.where(F.col("reason").isNull()).drop("reason"), table)
    finally:
        judged.unpersist()
