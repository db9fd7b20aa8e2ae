"""Quality rules for documents: plain counts, and resemblance to trusted text.

Words and pairs of neighbouring words are hashed into slots, more of them the more trusted text
there is: with too few, rare words of bad documents hide behind common ones. How often each
slot occurs in trusted documents, and how often in the whole corpus, gives two multinomial
distributions; the log of their ratio, averaged over a document's words and pairs, says how
much the document resembles the trusted ones. Everything runs as Spark expressions over a
document's row, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import SPACE_CLASS, WORD, labelled_sample, materialized

# Words and pairs of trusted text for each slot, at least; fewer say too little about a slot.
LEAST_PER_SLOT = 15
# Every task holds the ratios of all slots, which bounds their number.
MOST_SLOTS = 1 << 20
# Neighbouring slots that are counted in one row, a power of two.
SLOTS_A_ROW = 16
# Trusted documents that the target distribution is taken from, at most.
MAX_TRUSTED_ROWS = 20_000
# Count added to every slot of both distributions, so that rare slots of a small corpus say little.
SMOOTHING = 1
# Least mean log-likelihood ratio of a kept document.
LEAST_RATIO = -0.1
LEAST_WORDS = 50
MOST_REPEATED = 0.5
SPACES = rf"[{SPACE_CLASS}]+"
SYMBOLS = "[#*$%&|<>]"
# Positions of words in a text are kept in so many low bits beside a hash.
PLACE_BITS = 26


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has functions over arrays."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words of a text: what spaces, tabs, line feeds, vertical tabs, form feeds and returns separate."""
    return F.array_remove(F.split(text, SPACES), "")


def _next(values: Column, i: Column, ahead: int = 1) -> Column:
    return F.get(values, i + ahead)


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def slots_for(n: int) -> int:
    """Number of slots for ``n`` words and pairs of trusted text, a power of two."""
    return min(MOST_SLOTS, 1 << max(0, (n // LEAST_PER_SLOT).bit_length() - 1))


def _slot(hashed: Column, slots: int) -> Column:
    return hashed.bitwiseAND(F.lit(slots - 1)).cast("int")


def _pair_slot(hashes: Column, word: Column, i: Column, slots: int) -> Column:
    """Slot of a word and the one behind it; the last word makes a pair with the text's end."""
    return _slot(F.xxhash64(word, _next(hashes, i)), slots)


def slot_counts(texts: DataFrame, slots: int) -> DataFrame:
    """How often each slot occurs in the column ``text``: ``part``, and ``n0`` and on, the counts of its slots.

    Every task meets most of the slots. With a row for each, their numbers and the rows
    themselves would be most of what is shuffled, so neighbouring slots share one.
    """
    hashes, slot, together = F.col("hashes"), F.col("slot"), min(slots, SLOTS_A_ROW)
    hashed = materialized(texts.select("text"), hashes=word_hashes(words_of(F.col("text"))))
    both = F.concat(F.transform(hashes, lambda word: _slot(word, slots)), F.transform(hashes, lambda word, i: _pair_slot(hashes, word, i, slots)))
    counts = [F.count_if(slot.bitwiseAND(F.lit(together - 1)) == i).alias(f"n{i}") for i in range(together)]
    return hashed.select(F.explode(both).alias("slot")).groupBy(F.shiftright(slot, together.bit_length() - 1).alias("part")).agg(*counts)


def _counts(texts: DataFrame, slots: int) -> np.ndarray:
    """How often each slot occurs in the column ``text``, in their order."""
    rows = slot_counts(texts, slots).toArrow()
    counts = np.stack([rows[name].to_numpy() for name in rows.column_names if name != "part"], axis=1)
    found = np.zeros((slots // counts.shape[1], counts.shape[1]), np.int64)
    found[rows["part"].to_numpy()] = counts
    return found.reshape(-1)


def fit_ratios(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_TRUSTED_ROWS
) -> list[float]:
    """Log-likelihood ratio of each slot between trusted documents and the whole corpus.

    Trusted are the documents labelled 1, at most ``max_rows`` of them; the corpus counts in
    full. Without trusted documents, or any words, there is one slot with ratio 0.
    """
    trusted = labelled_sample(docs, labels.where(F.col(label_col) == 1), id_col, text_col, label_col, max_rows)
    target = _counts(trusted, MOST_SLOTS)
    slots = slots_for(int(target.sum()))
    # Slots are the low bits of a hash, so counts of fewer slots are sums of these.
    target, raw = target.reshape(-1, slots).sum(axis=0), _counts(docs.select(F.coalesce(text_col, F.lit("")).alias("text")), slots)
    if not target.any() or not raw.any():
        return [0.0]
    shares = [(counts + SMOOTHING) / (counts.sum() + SMOOTHING * slots) for counts in (target, raw)]
    return np.log(shares[0] / shares[1]).tolist()


def mean_ratio(hashes: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a document per word and pair; 0 without words."""
    slots = len(ratios)
    known = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<float>")
    own = let(known, lambda table: F.transform(hashes, lambda word, i: F.get(table, _slot(word, slots)).cast("double") + F.get(table, _pair_slot(hashes, word, i, slots))))
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes))).otherwise(0.0)


def repeated_words(hashes: Column) -> Column:
    """Words that stand in a window of three that occurs twice or more in the document, the first time included."""
    low = F.lit((1 << PLACE_BITS) - 1)
    marked = lambda h, i: F.xxhash64(h, _next(hashes, i), _next(hashes, i, 2)).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long"))
    windows = F.slice(F.transform(hashes, marked), F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))

    def same(a: Column, b: Column) -> Column:
        """Whether two windows have equal hashes, and then equal words."""
        at, other = (x.bitwiseAND(low).cast("int") for x in (a, b))
        equal = a.bitwiseXOR(b).bitwiseAND(F.lit(-1 << PLACE_BITS)) == 0
        for k in range(3):
            equal = equal & (F.get(hashes, at + k) == F.get(hashes, other + k))
        return F.coalesce(equal, F.lit(False))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(_next(places, i) - at, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    # Equal windows are neighbours when sorted.
    twice = lambda rows: F.filter(rows, lambda x, i: same(x, _next(rows, i)) | same(x, F.get(rows, i - 1)))
    places = let(F.sort_array(windows), lambda rows: F.array_sort(F.transform(twice(rows), lambda x: x.bitwiseAND(low).cast("int"))))
    return let(places, covered).cast("long")


def rule_counts(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules look at, one row for each row of ``docs``.

    ``id, n_words, word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` and ``ratio``. Null texts count as
    empty and get zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialized(docs.select(F.col(id_col).alias("id"), text.alias("text")), words=words_of(F.col("text")))
    rows = materialized(rows, hashes=word_hashes(F.col("words")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).alias("n_repeat_words"),
        mean_ratio(F.col("hashes"), ratios).alias("ratio"),
    )


def judged(counts: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``counts`` with ``base_failed``, true for short and repetitive documents, and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
