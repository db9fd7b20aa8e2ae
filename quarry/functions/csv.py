"""Quote-aware splitting of CSV lines as JVM-side column expressions.

A field is either enclosed in double quotes, inside which commas are data and a doubled
quote stands for one quote, or plain text without commas or quotes. One regular
expression pass extracts every field of a line; comparing the extracted length with the
line's length tells whether the line is a well-formed CSV record (an unbalanced or stray
quote leaves characters that no field covers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the matcher linear and free of deep backtracking on long lines.
_QUOTED = '"(?:[^"]++|"")*+"'
_PLAIN = '[^,"]*+'
# Every field is matched together with the comma in front of it; the line gets one extra
# comma in front so that its first field has one too.
_FIELD_AFTER_COMMA = f",({_QUOTED}|{_PLAIN})"


def csv_raw_fields(line: Column) -> Column:
    """Array of the raw field texts of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def csv_fields_cover(raw: Column, line: Column) -> Column:
    """True when the fields in ``raw`` account for every character of ``line``.

    Each field consumed one comma plus its own text, so a well-formed line satisfies
    ``fields + sum(len(field)) == len(line) + 1``. Anything skipped by the matcher, such as
    an unterminated quote or text after a closing quote, breaks the equality.
    """
    covered = F.length(F.array_join(raw, ""))
    return (F.size(raw) + covered) == (F.length(line) + 1)


def csv_unquote(field: Column) -> Column:
    """Removes enclosing quotes and undoubles inner quotes; plain fields pass unchanged."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_is_record(line: Column, fields: int) -> Column:
    """True when a line is exactly ``fields`` well-formed fields.

    Quotes may stand only around whole fields, so a line with a stray quote, or cut inside a
    quoted field, is none, however many quotes it holds.
    """
    field = f"(?:{_QUOTED}|{_PLAIN})"
    return line.rlike(rf"\A{field}(?:,{field}){{{fields - 1}}}\z")


def csv_field(raw: Column, position: int) -> Column:
    """The unquoted field at zero-based ``position``, null when the line is shorter."""
    return csv_unquote(F.try_element_at(raw, F.lit(position + 1)))
