"""Document quality, scored by boosted trees over statistics of each document.

The statistics say how a text is put together, not what it is about: kinds of characters,
lengths of words, lines and sentences, and how much repeats. They are worked out for many
texts at once from the texts' bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import boosted_trees
from quarry.llm.shared import by_slices, byte_table, labelled_sample, split_words

# Labelled documents that training uses at most; their statistics take a few MB on the driver.
MAX_TRAINING_ROWS = 20_000
# Kinds of characters that are counted, as strings of ASCII characters.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",", "!?", ";:'\"()-", "#*$%&|<>", "/\\=+_@[]{}^~`", "\n")


# Number of each character's kind by byte: 0 for other bytes.
KIND_OF = np.zeros(256, np.uint8)
for _number, _characters in enumerate(KINDS):
    KIND_OF[list(_characters.encode())] = _number + 1
# Lines are told apart as words are, with line feeds for spaces.
LINES = np.arange(256, dtype=np.uint8)
LINES[[10, 32]] = 32, 1


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct 64-bit keys of each text, of which 40 bits count."""
    marked = np.sort(text.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
    new = marked[np.flatnonzero(np.diff(marked, prepend=~marked[:1]))]
    return np.bincount((new >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text. A text without words gets zeros throughout."""
    words, lines, n = split_words(texts, byte_table()), split_words(texts, LINES), len(texts)
    counts, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    text, lengths = np.repeat(np.arange(n), counts), words.ends - words.starts
    some, some_lines = np.maximum(counts, 1), np.maximum(n_lines, 1)
    n_bytes = np.maximum(_per_text(lengths, words.bounds), 1)
    mean = n_bytes / some
    of_text = np.repeat(np.arange(n, dtype=np.int64) * 16, np.diff(words.text_starts))
    kinds = np.bincount(of_text + KIND_OF[lines.data], minlength=16 * n).reshape(n, 16)[:, 1 : len(KINDS) + 1]
    kinds[:, -1] = n_lines
    following = np.roll(words.hashes, -1)
    following[words.bounds[1:][counts > 0] - 1] = 0
    pairs = (following ^ words.hashes >> np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    columns = [
        np.log1p(counts),
        mean,
        np.sqrt(np.maximum(_per_text(lengths**2, words.bounds) / some - mean**2, 0)),
        _distinct(words.hashes, text, n) / some,
        _distinct(pairs, text, n) / some,
        _distinct(lines.hashes, np.repeat(np.arange(n), n_lines), n) / some_lines,
        counts / some_lines,
        _per_text(lengths == 1, words.bounds) / some,
        _per_text(lengths > 12, words.bounds) / some,
        *(kinds / n_bytes[:, None]).T,
    ]
    return np.where(counts[:, None] > 0, np.stack(columns, axis=1), 0.0)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.float64())
    return by_slices(texts, lambda part: pa.array(list(statistics(part)), kind), kind)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> boosted_trees.Trees:
    """Trees fitted to at most ``max_rows`` labelled documents.

    Labels without a value or an id are left out. With no labelled document of one kind the
    trees score every text alike.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, max_rows)
    rows = sample.select(_statistics("text").alias("x"), "label").toPandas().sort_values(["label", "x"], key=lambda c: c.map(lambda v: tuple(np.atleast_1d(v))))
    width = statistics(pa.array([""])).shape[1]
    return boosted_trees.fit(np.array([*rows["x"]]).reshape(-1, width), rows["label"].to_numpy(np.float64))


def score(text: Column | str, trees: boosted_trees.Trees) -> Column:
    """Chance from 0 to 1 that a text is of good quality. Nulls count as empty texts."""

    @F.arrow_udf(T.DoubleType())
    def chance(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(trees.scores(statistics(part)), pa.float64()), pa.float64())

    return chance(text)
