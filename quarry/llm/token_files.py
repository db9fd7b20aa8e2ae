"""Token ids of documents in ORC files, in order of their document ids.

ORC stores integers run-length encoded in stripes, each with row indexes (smallest and largest
document id of every few thousand rows) and Bloom filters on the document id. Readers take
stripes in parallel, and a read of some documents skips stripes and row groups by metadata.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shared import SLICE_BYTES, Words, by_slices, byte_table, split_words

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 10_000
BLOOM_FALSE_POSITIVES = 0.01
# Distinct pieces of texts whose ids one Python worker remembers, and how many it encodes in one call.
REMEMBERED_PIECES = 1_000_000
PIECES_AT_ONCE = 10_000
IDS = pa.list_(pa.int32())

# Kinds of ASCII characters between which texts are cut: digits, each a piece of its own, letters and signs.
# Other characters and apostrophes, which may belong to a word, stay with their neighbours.
KINDS = np.zeros(256, np.uint8)
KINDS[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "'"]] = 3
KINDS[list(b"0123456789")], KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 1, 2
BYTES = byte_table(lower=True)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceCache:
    """Token ids of texts, encoding every distinct piece once.

    The tokenizer must lower-case its input and treat digits, runs of letters and runs of signs
    independently. Pieces are found by a hash of their bytes, and the bytes are compared then.
    One cache serves all batches of a Python worker.
    """

    held: dict[str, PieceCache] = {}

    def __init__(self, definition: str, most: int = REMEMBERED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Sorted hashes and the place of each; by place, where its ids and bytes start, and how often it was met.
        self.hashes, self.places, self.met = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.id_starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.bytes, self.byte_starts = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    @classmethod
    def of(cls, definition: str, most: int) -> PieceCache:
        if definition not in cls.held:
            cls.held = {definition: cls(definition)}
        cls.held[definition].most = most
        return cls.held[definition]

    def add(self, hashes: np.ndarray, ids: np.ndarray, id_sizes: np.ndarray, content: np.ndarray, sizes: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.places = np.insert(self.places, at, len(self.places) + np.arange(len(hashes)))
        self.hashes, self.met = np.insert(self.hashes, at, hashes), np.append(self.met, np.zeros(len(hashes), np.int64))
        self.ids, self.bytes = np.append(self.ids, ids.astype(np.int32)), np.append(self.bytes, content)
        self.id_starts = np.append(self.id_starts, self.id_starts[-1] + np.cumsum(id_sizes))
        self.byte_starts = np.append(self.byte_starts, self.byte_starts[-1] + np.cumsum(sizes))

    def forget_rare(self, keep: int) -> None:
        """Forgets all but the ``keep`` pieces met most often."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[:keep])
        hashes = np.zeros(len(self.places), np.uint64)
        hashes[self.places] = self.hashes
        order, met = kept[np.argsort(hashes[kept])], self.met
        id_sizes, sizes = np.diff(self.id_starts)[order], np.diff(self.byte_starts)[order]
        ids, content = self.ids[_runs(self.id_starts[order], id_sizes)], self.bytes[_runs(self.byte_starts[order], sizes)]
        self.hashes, self.places, self.met = (x[:0] for x in (self.hashes, self.places, self.met))
        self.ids, self.bytes, self.id_starts, self.byte_starts = self.ids[:0], self.bytes[:0], self.id_starts[:1], self.byte_starts[:1]
        self.add(hashes[order], ids, id_sizes, content, sizes)
        self.met = met[order] // 2

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of some sorted hashes aren't remembered."""
        at = np.searchsorted(self.hashes, hashes)
        return np.append(self.hashes, ~hashes[-1:])[at] != hashes

    def learn(self, pieces: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encodes the pieces with sorted ``hashes``, first met as number ``first``, that aren't known."""
        new = self.unknown(hashes)
        if len(self.hashes) and len(self.hashes) + new.sum() > self.most:
            self.forget_rare(self.most // 2)
            new = self.unknown(hashes)
        self._encode(pieces, hashes[new], first[new])

    def _encode(self, pieces: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        starts, sizes = pieces.starts[first], pieces.ends[first] - pieces.starts[first]
        content, ends = pieces.data[_runs(starts, sizes)], np.cumsum(sizes)
        whole, ids, id_sizes = content.tobytes(), [], []
        texts = [whole[a:b].decode() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        # Many pieces in one call; the tokenizer tells which piece each id belongs to.
        for at in range(0, len(texts), PIECES_AT_ONCE):
            some = texts[at : at + PIECES_AT_ONCE]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            id_sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        if texts:
            self.add(hashes, np.concatenate(ids), np.concatenate(id_sizes), content, sizes)

    def encode_long(self, text: pa.Array, end_id: int) -> pa.Array:
        """What ``encode`` gives for an array of a single long text, which is worked on part by part."""
        content, at, ids = text[0].as_buffer().to_pybytes(), 0, []
        while at < len(content):
            space = content.find(b" ", at + SLICE_BYTES)
            to = space if space >= 0 else len(content)
            ids.append(self.encode(pa.array([content[at:to].decode()]), end_id).values[:-1])
            at = to
        flat = pa.concat_arrays([*ids, pa.array([end_id], pa.int32())])
        return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Ids of each text, followed by ``end_id``."""
        if any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.special):
            return self.encode_plainly(texts, end_id)
        pieces = split_words(texts, BYTES, KINDS)
        hashes, first, which = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        self.learn(pieces, hashes, first)
        places = self.places[np.searchsorted(self.hashes, hashes)]
        self.met[places] += np.bincount(which, minlength=len(places))
        places = places[which]
        sizes = pieces.ends - pieces.starts
        known = self.byte_starts[places + 1] - self.byte_starts[places]
        if not np.array_equal(sizes, known) or not np.array_equal(pieces.data[pieces.data != 32], self.bytes[_runs(self.byte_starts[places], sizes)]):
            # Two different pieces have one hash.
            return self.encode_plainly(texts, end_id)
        id_sizes = self.id_starts[places + 1] - self.id_starts[places]
        flat = self.ids[_runs(self.id_starts[places], id_sizes)]
        bounds = np.concatenate([[0], np.cumsum(id_sizes)])[pieces.bounds]
        flat = np.insert(flat, bounds[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(flat, pa.int32()))

    def encode_plainly(self, texts: pa.Array, end_id: int) -> pa.Array:
        return pa.array([[*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id] for text in texts.to_pylist()], IDS)


def token_ids(text: Column | str, tokenizer_file: str, end_id: int, remembered: int = REMEMBERED_PIECES) -> Column:
    """Ids of a text column as ``array<int>``, each closed by ``end_id``; nulls count as empty texts.

    The tokenizer's definition is read here and sent along, so executors need no such file.
    Each Python worker remembers the ids of up to ``remembered`` pieces; fewer take less memory and
    more time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        cache = PieceCache.of(definition, remembered)
        encoded = lambda part: cache.encode_long(part, end_id) if len(part) == 1 else cache.encode(part, end_id)
        return by_slices(texts, encoded, IDS)

    return ids(text)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", by_id: bool = True, remembered: int = REMEMBERED_PIECES
) -> None:
    """Writes ``(position, id, ids)`` to a new folder of ORC files.

    Documents are written in ascending order of the id, those without one first, or in a random
    order that spreads copies over all files if ``by_id`` is false. Texts are dealt out first and
    encoded where they are written, so ids aren't shuffled. ``position`` grows along the files; it
    settles the order of rows that repeat an id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if by_id:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    else:
        rows = rows.withColumn("place", F.xxhash64("id", F.monotonically_increasing_id())).repartition("place").sortWithinPartitions("place")
    rows = rows.select(F.monotonically_increasing_id().alias("position"), "id", token_ids("text", tokenizer_file, end_id, remembered).alias("ids"))
    options = {
        "orc.stripe.size": STRIPE_BYTES,
        "orc.row.index.stride": ROWS_PER_INDEX,
        "orc.bloom.filter.columns": "id",
        "orc.bloom.filter.fpp": BLOOM_FALSE_POSITIVES,
    }
    rows.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files``. Filters on ``id`` skip stripes by their metadata."""
    return spark.read.orc(path)


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, taken as little-endian 32-bit integers."""
    flat = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
    bounds = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())


def token_index(files: DataFrame) -> DataFrame:
    """Where each document lies in the stream of all ids: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. Counts are added up within each
    written partition first, then over the partitions, of which there are few.
    """
    part = F.shiftright("position", 33)
    rows = files.select("position", "id", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
    totals = files.groupBy(part.alias("part")).agg(F.sum(F.size("ids")).alias("total"))
    before = F.sum("total").over(_before("part")).alias("before")
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(_before("position", part))
    placed = rows.select("*", part.alias("part"), F.coalesce(inside, F.lit(0)).alias("inside")).join(F.broadcast(offsets), "part")
    return placed.select("id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def _before(order: str, *group: Column) -> WindowSpec:
    """All rows of the group that come before the current one."""
    return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
