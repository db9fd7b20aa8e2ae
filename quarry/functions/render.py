"""Rendering rows as report text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def delimited(columns: Sequence[Column | str], sep: str) -> Column:
    """Fields joined by ``sep`` with no quoting; a missing value is written ``null``."""
    return F.concat_ws(sep, *[_as_text(c) for c in columns])


def bracketed(columns: Sequence[Column | str]) -> Column:
    """A row written as ``[a,b]``, the way a row object prints itself."""
    return F.concat(F.lit("["), delimited(columns, ","), F.lit("]"))
