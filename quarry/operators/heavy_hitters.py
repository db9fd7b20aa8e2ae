"""Frequent items found in bounded memory.

Phase one keeps, in every task, a Misra-Gries summary of at most ``counters`` items (Misra
and Gries 1982; merging summaries by adding them keeps the guarantee, Agarwal et al.,
"Mergeable Summaries", 2012). A summary undercounts an item by at most ``n / (counters +
1)`` where ``n`` is the number of values the task saw, so after adding the summaries of all
tasks every item occurring at least ``share * N`` times keeps an estimate of at least
``(share - 1 / (counters + 1)) * N``. Only items reaching that are candidates, and there can
be at most ``1 / (share - 1 / (counters + 1))`` of them. Phase two counts the candidates
exactly in a second pass, with the candidate list broadcast under that proven bound.

Each task holds at most ``counters`` items plus one Arrow batch, and each shuffle carries at
most ``counters`` rows per task, however many distinct values there are. The per-task
summaries are computed with Arrow's vectorised hashing and grouping, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _summaries(counters: int):
    schema = pa.schema([("item", pa.string()), ("cnt", pa.int64())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = schema.empty_table()
        seen = 0
        for batch in batches:
            values = pc.drop_null(batch.column(0)).cast(pa.string())
            seen += len(values)
            if len(values) == 0:
                continue
            counted = pc.value_counts(values)
            fresh = pa.table([counted.field("values"), counted.field("counts").cast(pa.int64())], schema=schema)
            merged = pa.concat_tables([summary, fresh]).group_by("item").aggregate([("cnt", "sum")])
            summary = pa.table([merged.column("item"), merged.column("cnt_sum")], schema=schema)
            if summary.num_rows > counters:
                # Merge step: subtract the (counters + 1)-th largest count from every counter
                # and keep the positive ones, at most ``counters`` of them.
                top = pc.select_k_unstable(summary, k=counters + 1, sort_keys=[("cnt", "descending")])
                cut = pc.min(pc.take(summary.column("cnt"), top))
                kept = summary.filter(pc.greater(summary.column("cnt"), cut))
                summary = kept.set_column(1, "cnt", pc.subtract(kept.column("cnt"), cut))
        yield from summary.to_batches()
        # One extra row carries the number of values this task saw.
        yield pa.record_batch([pa.array([None], pa.string()), pa.array([seen], pa.int64())], schema=schema)

    return summarize


def frequent_items(values: DataFrame, column: str, share: float, counters: int | None = None) -> DataFrame:
    """Items of ``column`` making up at least ``share`` of its non-null values, exactly counted.

    Returns ``item, cnt``. ``counters`` (default ``10 / share``) is the size of each task's
    summary; it must exceed ``1 / share``. ``values`` is read twice, once per phase; the first
    phase runs when this function is called.
    """
    counters = counters or int(10 / share)
    slack = 1.0 / (counters + 1)
    if slack >= share:
        raise ValueError("counters must be larger than 1 / share")
    items = values.select(F.col(column).cast("string").alias("item"))
    summaries = items.mapInArrow(_summaries(counters), "item string, cnt long")
    # One aggregation adds up the summaries; its null item holds the number of values N.
    # The estimates (at most ``counters`` rows per task) are checkpointed, so the first
    # phase runs once although both the total and the candidates are read from it.
    checkpoint_dir(values.sparkSession)
    estimates = summaries.groupBy("item").agg(F.sum("cnt").alias("est")).checkpoint()
    n = estimates.agg(F.max(F.when(F.col("item").isNull(), F.col("est")))).scalar()
    # The null item passes too (its estimate is N) and matches nothing in the join.
    candidates = estimates.where(F.col("est") >= F.lit(share - slack) * n)
    # At most 1 / (share - slack) candidates: a proven bound for the broadcast.
    exact = (
        items.join(F.broadcast(candidates.select("item")), "item")
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return exact.where(F.col("cnt") >= F.lit(share) * n)
