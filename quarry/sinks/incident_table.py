"""The current-incidents table: one row per incident id, upserted in slices.

Each upsert writes one slice folder ``batch_id=<n>`` holding the new current row of every
incident it touched, and a reader takes, per id, the row of the newest slice. An upsert
writes and shuffles only the incidents in its batch; finding their stored versions scans
the slices once.
Rows carry the ordering key of their version (Updated On, source file, line reference) so
that a later upsert can tell whether the version it brings is newer; an older version only
raises the count of versions. Rewriting a slice with the same number (a batch replayed after
a failure) writes the same rows again.

A table is kept either by the streaming job or by batch upserts, not by both: the stream's
state does not see versions that batch upserts wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incidents import LATEST_COLUMNS, VERSION_FIELDS
from quarry.sinks import slices

ROW_COLUMNS = ["id", *VERSION_FIELDS, "versions"]


def write_slice(rows: DataFrame, table: str, batch_id: int) -> None:
    """Writes the rows of one upsert as slice ``batch_id``."""
    slices.write_slice(rows.select(*ROW_COLUMNS), table, batch_id)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per incident id (all stored columns): the row of the newest slice holding it."""
    return slices.current_rows(spark, table, ["id"], ROW_COLUMNS[1:])


def current_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The current incidents: ``id, date, primary_type, location_description, arrest,
    updated_on, versions``."""
    return current_rows(spark, table).select(*LATEST_COLUMNS)


def upsert(spark: SparkSession, batch: DataFrame, table: str, number: int | None = None) -> int:
    """Upserts the newest versions of one batch (``newest_versions`` rows) into ``table``.

    Each incident keeps the newer of its stored and its incoming version and adds up the
    version counts. The stored rows are first narrowed to the incidents of the batch, so
    only those are shuffled. Returns the number of the slice written.

    ``number`` says which batch this is. Running the newest batch again under its number
    replaces its slice and counts nothing twice; an older one can't be run again, since later
    slices build on it. Without a number every call adds a batch.
    """
    stored_slices = slices.read_slices(spark, table)
    newest = None if stored_slices is None else stored_slices.agg(F.max(slices.SLICE)).first()[0]
    next_id = number if number is not None else 0 if newest is None else newest + 1
    if newest is not None and next_id < newest:
        raise ValueError(f"batch {next_id} is older than the table's newest batch, {newest}")
    if newest is not None:
        stored_slices = stored_slices.where(F.col(slices.SLICE) < next_id)
    if newest is None or stored_slices.isEmpty():
        write_slice(batch, table, next_id)
        return next_id
    touched = stored_slices.join(batch.select("id"), "id", "left_semi")
    stored = slices.newest_rows(touched, ["id"], ROW_COLUMNS[1:])
    incoming = F.struct(*[F.col(f"n.{c}").alias(c) for c in VERSION_FIELDS])
    kept = F.struct(*[F.col(f"o.{c}").alias(c) for c in VERSION_FIELDS])
    merged = (
        batch.alias("n")
        .join(stored.alias("o"), F.col("n.id") == F.col("o.id"), "left")
        .select(
            F.col("n.id").alias("id"),
            F.when(F.col("o.id").isNull(), incoming).otherwise(F.greatest(incoming, kept)).alias("v"),
            (F.col("n.versions") + F.coalesce(F.col("o.versions"), F.lit(0))).alias("versions"),
        )
        .select("id", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS], "versions")
    )
    write_slice(merged, table, next_id)
    return next_id
