"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits. When two fingerprints
differ in at most two bits, at least one segment is equal in both, and the next one differs in
at most two bits. The binary Golay code finds such a pair of segments by equality: each 23-bit
word lies within three bits of exactly one codeword, and a word three bits away has five more
codewords at distance four. Words within two bits of each other always share one of these one
to six codewords. So a key is a whole segment plus the index of a codeword near the next
segment; equal keys are joined and the bit distance of each candidate pair is checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shared import by_slices
from quarry.operators.graph import settled_stars
from quarry.session import checkpoint_dir

HASH_SEED = 42
MAX_BITS = 2
SHINGLE_WORDS = 3
# Generator polynomial of the [23, 12] Golay code.
GENERATOR = 0xC75
# First bit and width of each segment of a fingerprint.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
# A key shared by more fingerprints than this is resolved by neighbourhoods, not by pairs.
CROWDED = 64


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _near_errors() -> np.ndarray:
    """By syndrome: the changes that lead to the codewords near a word, padded to six by repeats."""
    unit = [_syndrome(1 << bit) for bit in range(23)]
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= unit[bit]
            held = near[syndrome]
            if not held or (weight == 4 and held[0].bit_count() == 3):
                held.append(sum(1 << bit for bit in bits))
    return np.array([(held * 6)[:6] if len(held) == 1 else held for held in near], np.uint64)


def _syndromes() -> np.ndarray:
    """Syndromes of the words with only high bits (first row) and only low bits (second row)."""
    return np.array([[_syndrome(x << 12) if x < 2048 else 0 for x in range(4096)], [_syndrome(x) for x in range(4096)]])


class GolayKeys:
    """Candidate keys of fingerprints; the code's tables are made once per process."""

    _tables: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def codewords(cls, words: np.ndarray) -> np.ndarray:
        """Indices of the codewords near each 23-bit word: a row of six, repeats included."""
        if cls._tables is None:
            cls._tables = _near_errors(), _syndromes()
        near, syndromes = cls._tables
        found = syndromes[0][words >> np.uint64(12)] ^ syndromes[1][words & np.uint64(4095)]
        return (words[:, None] ^ near[found]) >> np.uint64(11)

    @classmethod
    def keys(cls, prints: np.ndarray) -> list[np.ndarray]:
        """Distinct keys of each unsigned 64-bit fingerprint."""
        parts = [prints >> np.uint64(at) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
        made = []
        for i, part in enumerate(parts):
            made.append((np.uint64(i << 40) | part[:, None] << np.uint64(12)) | cls.codewords(parts[(i + 1) % 3]))
        return [np.unique(row) for row in np.hstack(made)]


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(x), HASH_SEED) for x in zip(*shingles, strict=False)])
    total, ones = len(hashes) // 8, np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 16):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (8 << 16)], np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a bigint.

    Letters A-Z are lower-cased, words are what white space separates, and every shingle of
    ``shingle_words`` words counts as often as it stands there; a shorter text is one shingle.
    A bit is set when it is set in over half of the shingles' XXH64 hashes. Nulls count as
    empty texts, which get 0.
    """

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        made = lambda part: pa.array([fingerprint_of(x, shingle_words) for x in part.cast(pa.binary()).to_pylist()], pa.int64())
        return by_slices(texts, made, pa.int64())

    return of(text)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _golay_keys(prints: pa.Array) -> pa.Array:
    if not len(prints):
        return pa.array([], pa.list_(pa.int64()))
    rows = GolayKeys.keys(prints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows).astype(np.int64)))


def linked_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Distinct edges ``(a, b)``, ``a > b``, that connect all fingerprints at most two bits apart.

    ``prints`` has one row ``(fp, node)`` for each distinct fingerprint. Candidates that share
    a key are compared in pairs, unless more than ``crowded`` fingerprints share it. Members of
    such keys are linked exactly without pairs: two of them are within two bits of each other
    if and only if some 64-bit value is within one bit of both, and no value has more than 65
    such neighbours, so each value links its neighbours to the smallest one.
    """
    keyed = prints.select("fp", "node", F.explode(_golay_keys("fp")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1).checkpoint()
    shared = keyed.join(sizes, "key").checkpoint()
    few = shared.where(F.col("n") <= crowded).select("key", "fp", "node")
    other = few.select("key", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_BITS
    pairs = few.join(other, (few["key"] == other["key"]) & (F.col("node") > F.col("node2")) & near)
    edges = pairs.select(F.col("node").alias("a"), F.col("node2").alias("b"))

    many = shared.where(F.col("n") > crowded).select("fp", "node").distinct()
    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    around = many.select("fp", "node", F.explode(F.array(*[F.lit(x).cast("bigint") for x in flips])).alias("flip"))
    members = around.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_list("node").alias("near"))
    stars = members.where(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
    return edges.unionByName(stars.where(F.col("a") > F.col("b"))).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The group of near-duplicates of every document: ``(id, fingerprint, component)``.

    Documents whose fingerprints differ in at most two bits are linked, and links hold
    transitively; ``component`` is the smallest id in the group. Texts without words share
    fingerprint 0 and so form a group. Every input row gives one row, also rows that repeat an
    id. Rows without an id get the group of their fingerprint, null if no other row has it;
    they link no other groups. ``fingerprint`` is a bigint.

    Texts are read once: fingerprints are checkpointed, and equal ones count once from there on.
    """
    checkpoint_dir(docs.sparkSession)
    made = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fp")).checkpoint()
    prints = made.groupBy("fp").agg(F.min("id").alias("node")).checkpoint()
    stars = settled_stars(linked_fingerprints(prints.where(F.col("node").isNotNull())))
    groups = prints.join(stars, prints["node"] == stars["a"], "left")
    groups = groups.select(F.col("fp").alias("_fp"), F.coalesce("b", "node").alias("component")).checkpoint()
    return made.join(groups, made["fp"] == groups["_fp"], "left").select("id", F.col("fp").alias("fingerprint"), "component")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those whose group of near-duplicates has a smaller id.

    All rows that carry the kept id stay, and so do rows without an id.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
