"""Mixing the sources of a corpus to target weights.

Every source's documents stand in a fixed random order, cut into blocks of about equal length.
A source is taken as often as its target asks: some whole passes over its blocks, then part of
one more. Each taken block is a draw. A tree splits the draws of all sources among output
shards: at each node a multivariate hypergeometric draw decides how many draws of every source
go to the left half of the shards, as if all draws were shuffled together. A shard finds its
quotas by walking from the root to its leaf with the same random numbers at the same nodes, so
shards are worked out independently, draws are disjoint, and the quotas add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import WORD
from quarry.session import checkpoint_dir

BLOCK_WORDS = 1 << 15
SHARD_WORDS = 1 << 21
MAX_PASSES = 3
# Sources whose totals the driver may hold, a few dozen bytes each.
MAX_SOURCES = 1_000_000
# Documents whose lengths are added up in one group, by expectation.
DOCS_PER_BUCKET = 500


def capped_targets(sizes: list[int], weights: list[int], max_passes: int = MAX_PASSES) -> list[float]:
    """Shares of the sum of ``sizes`` by weight, none above ``max_passes`` times its own size.

    What a cap cuts off goes to the other sources by weight, until none is above its cap.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > max_passes * sizes[i]]
        for i in full or free:
            targets[i] = float(max_passes * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free.difference_update(full)
    return targets


def split_draws(draws: np.ndarray, left_total: int, seed: tuple[int, ...]) -> np.ndarray:
    """How many of each source's ``draws`` are among ``left_total`` taken at random from all."""
    return np.random.default_rng(seed).multivariate_hypergeometric(draws, left_total, method="marginals")


def shard_quotas(draws: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of each source that ``shard`` of ``shards`` gets."""
    first, low, high = np.zeros_like(draws), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = split_draws(draws, int(draws.sum()) * (middle - low) // (high - low), (seed, low, high))
        if shard < middle:
            draws, high = left, middle
        else:
            first, draws, low = first + left, draws - left, middle
    return first, draws


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``(id, copy, source, size)``: words of each document; ``copy`` numbers rows that repeat an id."""
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("source", "size")))


def source_quotas(sizes: DataFrame, weights: Sequence[int], max_passes: int, block_words: int) -> list[dict]:
    """What is taken of each source, as one row per source in code-point order, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    weight = [weights[i % len(weights)] for i in range(len(totals))]
    rows = []
    for number, (row, target) in enumerate(zip(totals, capped_targets([row["size"] for row in totals], weight, max_passes), strict=True)):
        size = row["size"]
        whole, rest = divmod(round(target), size) if size else (0, 0)
        blocks, more = -(-size // block_words), -(-rest // block_words)
        rows.append(
            {"source": row["source"], "number": number, "source_size": size, "target": target, "whole": whole, "rest": rest}
            | {"blocks": blocks, "more": more, "draws": whole * blocks + more, "buckets": -(-row["docs"] // DOCS_PER_BUCKET)}
        )
    return rows


def _shards(spark: SparkSession, quotas: list[dict], shards: int, seed: int) -> DataFrame:
    """``(number, draw, shard)`` for every draw of every source."""
    draws = np.array([row["draws"] for row in quotas], np.int64)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, count = shard_quotas(draws, shards, shard, seed)
                number = np.flatnonzero(count)
                columns = [number, first[number], count[number], np.full(len(number), shard)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["number", "first", "count", "shard"])

    found = spark.range(shards).mapInArrow(leaves, "number long, first long, count long, shard long")
    return found.select("number", F.explode(F.sequence("first", F.expr("first + count - 1"))).alias("draw"), "shard")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and what the mix takes of them.

    Sources are sorted by code point, null last, and ``weights`` repeat over them. Together
    they get as many words as there are; none gets more than ``max_passes`` times its own.

    First result: ``(id, copy, source, size, source_size, target)``, one row for each input row;
    ``copy`` tells rows apart that repeat an id. Null texts have size 0.

    Second result: ``(id, copy, size, pass, words, shard, place)``, one row each time a document
    is taken. ``words`` is less than ``size`` only for the document of each source at which its
    last, partial pass ends. ``place`` orders a shard's rows at random. Texts without words are
    never taken. The same rows give the same mix again, however they are partitioned.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sizes = document_sizes(docs, id_col, text_col, source_col).checkpoint()
    quotas = source_quotas(sizes, weights, max_passes, block_words)
    kinds = "source string, number long, source_size long, target double, whole long, rest long, blocks long, more long, draws long, buckets long"
    table = spark.createDataFrame([tuple(row.values()) for row in quotas], kinds)
    known = sizes.join(F.broadcast(table.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))

    # Where each document starts in the random order of its source: first within small buckets, then over them.
    order = F.xxhash64("id", "copy", F.lit(seed))
    rows = known.where("size > 0").withColumn("order", order).withColumn("bucket", F.expr("pmod(order, buckets)"))
    inside = F.sum("size").over(Window.partitionBy("number", "bucket").orderBy("order", "id", "copy")) - F.col("size")
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("number").orderBy("bucket")) - F.col("total")
    offsets = totals.select("number", "bucket", before.alias("before"))
    placed = rows.withColumn("inside", inside).join(offsets, ["number", "bucket"]).withColumn("start", F.expr("before + inside"))

    taken = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("whole").cast("int"))))
    taken = taken.withColumn("words", F.expr("IF(pass < whole, size, least(size, rest - start))")).where("words > 0")
    # Blocks of a pass are drawn in an order of its own: a multiple of a prime, shifted, modulo their number.
    count = F.expr("IF(pass < whole, blocks, more)")
    shift = F.pmod(F.xxhash64("number", "pass", F.lit(seed)), count)
    drawn = F.pmod(F.floor(F.expr(f"start / {block_words}")) * F.lit(2_147_483_647) + shift, count)
    taken = taken.withColumn("draw", (F.col("pass") * F.col("blocks") + drawn).cast("long"))
    shards = max(1, -(-sum(round(row["target"]) for row in quotas) // shard_words))
    taken = taken.join(_shards(spark, quotas, shards, seed), ["number", "draw"])
    place = F.xxhash64("id", "copy", "pass", F.lit(seed + 1))
    return (
        known.select("id", "copy", "source", "size", "source_size", "target"),
        taken.select("id", "copy", "size", "pass", "words", "shard", place.alias("place")),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", in_order: bool = True, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row each time a document is taken.

    Documents are taken whole. Where a source's quota ends within one, it is taken if more than
    half of it lies before that end. Unless ``in_order`` is false, each partition holds whole
    shards, one after the other, with their rows in random order, so files written from the
    result can be trained on as they are; this shuffles the texts once more.
    """
    _, taken = mix(docs, id_col, text_col, source_col, **options)
    taken = taken.where("2 * words >= size").select(F.col("id").alias("_id"), F.col("copy").alias("_taken_copy"), "shard", "place")
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD))
    numbered = docs.select(
        F.struct(*[docs[name] for name in docs.columns]).alias("document"),
        F.col(id_col).alias("_doc"),
        F.row_number().over(Window.partitionBy(id_col).orderBy(source_col, size, text_col)).alias("_copy"),
    )
    # Compared by difference, so that rows stay where the numbering by id has put them.
    joined = numbered.join(taken, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_copy") - F.col("_taken_copy") == 0))
    rows = joined.select("shard", "place", "document")
    return (rows.repartition("shard").sortWithinPartitions("shard", "place") if in_order else rows).select("document.*")
