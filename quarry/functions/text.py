"""Tokenizers as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, combining marks and decimal digits.
WORD_RUN = r"[\p{L}\p{M}\p{Nd}]+"

# The characters that count as white space when deciding whether a line is blank.
BLANK_LINE = r"\A[ \t\r\x{A0}]+\z"


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on U+0020 only, like Java's ``String.split(" ")``.

    Trailing empty tokens are dropped while leading and inner ones are kept, so an empty
    line gives one empty token and a non-empty line of only spaces gives none. ``rtrim``
    removes trailing U+0020 characters only, which is exactly the trailing-empty rule.
    """
    trimmed = F.rtrim(line)
    only_spaces = (line != "") & (trimmed == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def word_tokens(line: Column) -> Column:
    """Normalisable word runs of a line, case not yet folded."""
    return F.regexp_extract_all(line, F.lit(WORD_RUN), 0)


def fold_word(token: Column) -> Column:
    """Locale-independent lower case of a token."""
    return F.lower(token)


def fold_text(text: Column) -> Column:
    """Lower case after trimming outer white space, used to compare names loosely."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
