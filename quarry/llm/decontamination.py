"""Finding passages of benchmark items in documents, also where a few words were changed.

An item and a passage are close when few words have to be inserted, removed or replaced. The
random walk of Chakraborty, Goldenberg and Koucky maps that edit distance to Hamming distance:
it copies the current word to its output and moves on or stays, as a random bit of that word
says, so two walks fall into step again behind an edit. Bit sampling then takes a few output
positions as a key. Several walks, each with its own bits and positions, give items and
windows of documents keys; an equal key makes a candidate, and its edit distance is worked out
exactly.

Two walks drift apart with every edit, so long items get their keys from several short pieces:
one of them has no more than its share of the edits. Windows are as long as short items, in size
classes, or as the pieces. An edit breaks at most two of an item's pairs of
neighbouring words, so windows with too few such pairs can't be within the distance and get no
keys. Items of a few words are looked for as they stand: with a word changed, they would also be
found where nobody copied them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import Words, by_slices, byte_table, run_folder, split_words

# Edits allowed for each word of an item.
MAX_EDITS = 0.2
# Items of fewer words are found as exact copies only.
LEAST_WORDS = 8
# Phrases with fewer words and fewer bytes than these are in ordinary texts too, and say nothing about a copy.
LEAST_EXACT_WORDS, LEAST_EXACT_BYTES = 4, 40
# Items of twice as many words or more get their keys from pieces of this length.
PIECE_WORDS = 12
SAMPLES = 4
# With so many walks, at least 95 % of passages get a key of their item at the largest distance
# allowed, whatever the item's length.
WALKS = 19
# Words of benchmark items that one pass over the documents looks for. Their index takes about 240 MB in a worker.
BLOCK_WORDS = 500_000
BYTES = byte_table(lower=True, only_letters=True)
MATCHES = "array<struct<item: int, start: bigint, end: bigint, edits: int>>"


def most_edits(n_words: int) -> int:
    """Edits between an item of ``n_words`` and a passage of it, at most."""
    return int(MAX_EDITS * n_words) if n_words >= LEAST_WORDS else 0


def size_class(n_words: int) -> int:
    """Window length for items of ``n_words``: the largest of 8, 10, 12, 15, ... that isn't longer."""
    size = LEAST_WORDS
    while size * 5 // 4 <= n_words:
        size = size * 5 // 4
    return size


def pieces_of(n_words: int) -> tuple[int, list[int]]:
    """Window length for an item of ``n_words``, and the first word of each piece that gets keys."""
    if n_words < 2 * PIECE_WORDS:
        return size_class(n_words), [0]
    count = n_words // PIECE_WORDS
    return PIECE_WORDS, [i * (n_words - PIECE_WORDS) // (count - 1) for i in range(count)]


def _among(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``held``."""
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


def walk_keys(
    hashes: np.ndarray, starts: np.ndarray, size: int, walk: int, partial: list[np.ndarray], learn: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Number and key of windows of ``size`` words under one random walk.

    ``partial`` holds the sorted keys of all items as they are after each sampled position. With
    ``learn`` it gets them from these windows; otherwise windows whose key isn't among them are
    left behind on the way, since they can't match in the end.
    """
    rng = np.random.default_rng((size, walk))
    bits = rng.integers(1, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sampled = np.sort(rng.choice(2 * size, SAMPLES, replace=False)).tolist()
    number, at, ends, keys = np.arange(len(starts)), starts.copy(), starts + size, np.full(len(starts), walk, np.uint64)
    for step in range(sampled[-1] + 1):
        word = hashes[np.minimum(at, len(hashes) - 1)] * (at < ends)
        at += (word * bits[step] >> np.uint64(63)).astype(np.int64)
        if step in sampled:
            keys = (keys ^ word) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
            if learn:
                partial.append(np.unique(keys))
            else:
                stay = np.flatnonzero(_among(keys, partial[sampled.index(step)]))
                number, at, ends, keys = number[stay], at[stay], ends[stay], keys[stay]
    return number, keys


def run_keys(hashes: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    """Key of the ``n_words`` words behind each start."""
    keys = np.zeros(len(starts), np.uint64)
    for k in range(n_words):
        keys = (keys ^ hashes[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def _equal_keys(keys: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of equal keys: its place in the sorted ``keys`` and its place in ``made``."""
    first = np.searchsorted(keys, made)
    count = np.searchsorted(keys, made, "right") - first
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count), np.repeat(np.arange(len(made)), count)


def closest_end(masks: dict[int, int], n: int, words: list[int]) -> tuple[int, int]:
    """Least edits from ``n`` item words to a run within ``words``, and where the first such run ends.

    ``masks`` has the places of each item word as bits; columns of the edit table are worked out
    as differences, all rows at once.
    """
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, edits, best = full, 0, n, (n, 0)
    for end, word in enumerate(words, 1):
        same = masks.get(word, 0)
        across = ((same & up) + up ^ up) | same
        more, less = down | full & ~(across | up), up & across
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | full & ~(same | down | more), more & (same | down)
        best = min(best, (edits, end))
    return best


@dataclass
class Items:
    """Benchmark items with their keys by window length and walk.

    Each key has its item and the place of its piece in the item. ``piece_edits`` is how many
    edits the best piece of an item can have, by window length. Short items have one key each in
    ``short``, by their number of words; ``openings`` are their first words.
    """

    known: np.ndarray
    forward: list[dict[int, int]]
    backward: list[dict[int, int]]
    lengths: np.ndarray
    keys: dict[int, list[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]]
    piece_edits: dict[int, int]
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    openings: np.ndarray


def _pair_slots(words: Words) -> np.ndarray:
    """Slot of each word and the next one in the table of known pairs."""
    pairs = (words.hashes[:-1] ^ words.hashes[1:] >> np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (pairs >> np.uint64(42)).astype(np.int64)


def index_items(texts: list[str | None]) -> Items:
    """Items that say nothing about a copy stay in the list, but have no keys."""
    words = split_words(pa.array([x or "" for x in texts], pa.string()), BYTES, ideographs=True)
    lengths, known = np.diff(words.bounds), np.zeros(1 << 22, np.uint8)
    known[_pair_slots(words)[np.repeat(lengths >= LEAST_WORDS, lengths)[:-1]]] = 1
    pieces: dict[int, list[tuple[int, int]]] = {}
    piece_edits: dict[int, int] = {}
    for item, n in enumerate(lengths.tolist()):
        if n >= LEAST_WORDS:
            size, offsets = pieces_of(n)
            pieces.setdefault(size, []).extend((item, offset) for offset in offsets)
            piece_edits[size] = max(piece_edits.get(size, 0), most_edits(n) // len(offsets))
    places: tuple[list[dict[int, int]], list[dict[int, int]]] = ([], [])
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        own = words.hashes[a:b].tolist()
        for masks, order in zip(places, (own, own[::-1]), strict=True):
            masks.append({})
            for bit, word in enumerate(order):
                masks[-1][word] = masks[-1].get(word, 0) | 1 << bit
    keys: dict[int, list[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]] = {}
    for size, held in sorted(pieces.items()):
        owners, offsets = np.array(held, np.int64).T
        keys[size] = []
        for walk in range(WALKS):
            partial: list[np.ndarray] = []
            _, found = walk_keys(words.hashes, words.bounds[owners] + offsets, size, walk, partial, learn=True)
            order = np.argsort(found, kind="stable")
            keys[size].append((partial, found[order], owners[order], offsets[order]))
    sizes = np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds])
    exact = (lengths < LEAST_WORDS) & ((lengths >= LEAST_EXACT_WORDS) | (sizes >= LEAST_EXACT_BYTES))
    short = {}
    for n in np.unique(lengths[exact]).tolist():
        owners = np.flatnonzero(exact & (lengths == n))
        found = run_keys(words.hashes, words.bounds[owners], n)
        order = np.argsort(found, kind="stable")
        short[n] = found[order], owners[order]
    return Items(known, *places, lengths, keys, piece_edits, short, np.unique(words.hashes[words.bounds[:-1][exact]]))


def _candidates(items: Items, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Items that share a key with a window, and the word where each would begin if nothing were edited before the window."""
    held = np.concatenate([[0], np.cumsum(items.known[_pair_slots(words)], dtype=np.int32)])
    tail = np.pad(held, (0, max(items.keys, default=0)), "edge")
    found_items, found_starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, walks in items.keys.items():
        # Windows may reach into the next text.
        least = size - 1 - 2 * items.piece_edits[size]
        starts = np.flatnonzero(tail[size - 1 :][: len(held)] - held >= least)
        for walk, (partial, keys, owners, offsets) in enumerate(walks):
            hit, made = walk_keys(words.hashes, starts, size, walk, partial)
            place, which = _equal_keys(keys, made)
            found_items.append(owners[place])
            at = starts[hit][which]
            text_starts = words.bounds[np.searchsorted(words.bounds, at, "right") - 1]
            found_starts.append(np.maximum(at - offsets[place], text_starts))
    if items.short:
        starts = np.flatnonzero(_among(words.hashes, items.openings))
        room = words.bounds[np.searchsorted(words.bounds, starts, "right")] - starts
        for n, (keys, owners) in items.short.items():
            inside = starts[room >= n]
            place, which = _equal_keys(keys, run_keys(words.hashes, inside, n))
            found_items.append(owners[place])
            found_starts.append(inside[which])
    return np.concatenate(found_items), np.concatenate(found_starts)


def find_items(items: Items, texts: pa.Array) -> list[list[dict]]:
    """Passages of items in each text, each with its place in code points and its number of edits."""
    words, out = split_words(texts, BYTES, ideographs=True), [[] for _ in range(len(texts))]
    if not len(words.hashes) or not (items.keys or items.short):
        return out
    owners, starts = _candidates(items, words)
    order = np.lexsort((starts, owners))
    last_item, covered, done = -1, -1, set()
    for item, start in zip(owners[order].tolist(), starts[order].tolist(), strict=True):
        n = int(items.lengths[item])
        allowed = most_edits(n)
        if item == last_item and start <= covered:
            continue
        text = int(np.searchsorted(words.bounds, start, "right")) - 1
        last_item, covered = item, min(start + allowed, int(words.bounds[text + 1]) - 1)
        low = max(int(words.bounds[text]), start - allowed)
        region = words.hashes[low : min(int(words.bounds[text + 1]), start + n + 2 * allowed + 1)].tolist()
        edits, end = closest_end(items.forward[item], n, region)
        if edits > allowed or (item, low + end) in done:
            continue
        done.add((item, low + end))
        length = closest_end(items.backward[item], n, region[:end][::-1])[1]
        a, z = words.starts[low + end - length], words.ends[low + end - 1]
        before, inside = (np.count_nonzero(words.data[x:y] & 0xC0 != 0x80) for x, y in ((words.text_starts[text], a), (a, z)))
        out[text].append({"item": item, "start": int(before), "end": int(before + inside), "edits": edits})
    return out


def _passages(text: str, items: Items) -> Column:
    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
        return by_slices(texts, lambda part: pa.array(find_items(items, part), kind), kind)

    return matches(text)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """The benchmark's rows in lists of about ``BLOCK_WORDS`` words, taking four bytes for a word."""
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        block.append(row)
        size += len((row[1] or "").encode()) // 4 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id, item_id, start, end, edits)`` for every passage of an item in a document.

    ``start`` and ``end`` are code points of the document's text, end exclusive. Case and
    punctuation don't count, and an ideograph is a word. Passages may differ from their item by
    one word in five; items under ``LEAST_WORDS`` words must be there as they stand, and those of
    both fewer than ``LEAST_EXACT_WORDS`` words and fewer than ``LEAST_EXACT_BYTES`` bytes aren't
    looked for. Null and empty texts have no passages; an item that repeats is found under each
    of its ids.

    The search runs at once, with a pass over the documents for each block of the benchmark, and
    what it finds is a table on shared storage.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    nothing = rows.where("false").selectExpr("id", f"CAST(NULL AS {item_type}) AS item_id", "0L AS start", "0L AS end", "0 AS edits")
    nothing.write.parquet(path)
    for block in _blocks(benchmark, item_id_col, item_text_col):
        passages = _passages("text", index_items([row[1] for row in block]))
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"item int, item_id {item_type}")
        hits = rows.select("id", F.explode(passages).alias("hit")).select("id", "hit.*")
        hits.join(F.broadcast(names), "item").select("id", "item_id", "start", "end", "edits").write.mode("append").parquet(path)
    return spark.read.schema(nothing.schema).parquet(path)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item. Rows without an id stay."""
    leaked = benchmark_passages(docs, benchmark, id_col, text_col, **columns).select(F.col("id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col] == leaked["_leaked"], "left_anti")
