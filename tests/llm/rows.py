"""Made-up documents with the odd rows that every corpus operator has to take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, start long"


def prose(seed: int, words: int, vocabulary: int = 900) -> str:
    """Invented text of ``words`` words, the same for the same seed."""
    out, x = [], seed * 7919 + 13
    for _ in range(words):
        x = (x * 1103515245 + 12345) % (1 << 31)
        n = (x >> 8) % vocabulary
        out.append("abcdefghij"[n % 10] + "aeiou"[n // 10 % 5] + "klmnprstvz"[n // 50 % 10] + "aeo"[n // 500 % 3])
    return " ".join(out)


def odd_documents(spark):
    """Nulls in every column, texts without words, a long text, repeated rows; clashing column names."""
    rows = [
        (1, prose(1, 80), "en", "a", 5, None, 9),
        (1, prose(1, 80), "en", "a", 5, None, 9),
        (2, None, None, None, None, "x", None),
        (3, "", "en", "b", 0, None, 1),
        (4, " \t\r\n", "en", "b", 4, None, 1),
        (5, "één ß İ \U0001f600   word", "de", "a", 9, "x", 1),
        (6, prose(6, 30_000), "en", "b", None, None, 1),
        (7, "word", "en", None, 4, None, 1),
        (None, prose(8, 60), "en", "a", 1, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
