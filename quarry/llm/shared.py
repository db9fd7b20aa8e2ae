"""Small pieces that several corpus operators use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE_CLASS}]+"
# Text that a Python task works on at once; bounds its memory whatever the batch holds.
SLICE_BYTES = 2 << 20


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder on the storage that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, cut into arrays of about ``max_bytes``; nulls become empty texts.

    A longer single text forms a slice of its own. An empty array gives no slice.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts.slice(at, to - at)
        at = to


def by_slices(texts: pa.Array, result: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """``result`` of every slice of ``texts``, joined to one array of ``kind``."""
    parts = [result(part) for part in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


# Odd multiplier of the word hash, and its inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def byte_table(lower: bool = False, only_letters: bool = False) -> np.ndarray:
    """What each byte of a text becomes before words are split at spaces.

    White space becomes a space. ``lower`` lower-cases A-Z; ``only_letters`` also makes every
    other ASCII byte a space unless it is a letter or a digit. Bytes of other letters stay.
    """
    table = np.arange(256, dtype=np.uint8)
    table[9:14] = 32
    if only_letters:
        table[[x for x in range(128) if not chr(x).isalnum()]] = 32
    if lower:
        table[65:91] += 32
    return table


@dataclass
class Words:
    """The words of several texts: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash's multiplier and of its inverse, for positions below ``n``; kept by the process."""
    if len(_powers[0]) < n:
        for k, base in enumerate((HASH_BASE, HASH_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _kind_cuts(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words are cut because bytes are of different kinds, as a mark for each byte and the end."""
    cut, kind = np.zeros(len(data) + 1, bool), kinds[data]
    cut[1:-1] = ((kind[1:] != kind[:-1]) | (kind[1:] == 1)) & (kind[1:] > 0) & (kind[:-1] > 0)
    return cut


def _ideograph_cuts(data: np.ndarray) -> np.ndarray | None:
    """Marks before and behind each ideograph and kana, or None without any. These are U+3000 to U+9FFF, three bytes each."""
    own = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(own):
        return None
    cut = np.zeros(len(data) + 1, bool)
    cut[own] = cut[own + 3] = True
    return cut


def split_words(texts: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None, ideographs: bool = False) -> Words:
    """Words of ``texts`` after each byte went through ``table``, with a 64-bit hash of each word.

    With ``kinds``, a number for each byte, words are also cut between two bytes whose kinds
    differ and behind each byte of kind 1. Next to a byte of kind 0 there is no such cut. With
    ``ideographs``, each ideograph and kana is a word, since their scripts put no spaces.
    Works on the bytes of all texts at once. The hash is a polynomial of a word's bytes: a
    difference of two running sums, moved to position zero.
    """
    closed = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = table[np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]] if len(closed) else np.zeros(0, np.uint8)
    filled = np.concatenate([[False], data != 32, [False]])
    cut = _kind_cuts(data, kinds) if kinds is not None else _ideograph_cuts(data) if ideographs else None
    if cut is None:
        edges = np.flatnonzero(filled[1:] != filled[:-1])
        starts, ends = edges[::2], edges[1::2]
    else:
        starts = np.flatnonzero(filled[1:] & (cut | ~filled[:-1]))
        ends = np.flatnonzero(filled[:-1] & (cut | ~filled[1:]))
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = data
    sums[1:] += np.uint64(1)
    sums[1:] *= powers[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    at = offsets - offsets[0]
    return Words(data, at, starts, ends, np.searchsorted(starts, at), hashes ^ hashes >> np.uint64(32))


def materialized(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row.

    Higher-order functions evaluate what stands inside them for every element. A column that
    comes out of a generator is a value by then; the optimizer can't put its expression back.
    """
    made = F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()])))
    return df.select("*", made)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int
) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, the same ones on every run.

    The rows with the smallest hash of their id are taken, from all labels when there are no
    more. Only their ids, at most ``max_rows``, are broadcast; documents aren't shuffled.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"), order.alias("_order"))
        .orderBy("_order", "_id", "_label")
        .limit(max_rows)
    )
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.join(F.broadcast(chosen), "_id").select(F.col("_text").alias("text"), F.col("_label").alias("label"))
