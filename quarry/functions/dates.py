"""Date and time expressions for the text layouts the exports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MM/dd/yyyy hh:mm:ss AM, a 12-hour clock with an AM/PM marker.
US_TIMESTAMP_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M\z"


def _int_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_us_timestamp(text: Column) -> Column:
    """Zone-less timestamp of the wall-clock time written as ``MM/dd/yyyy hh:mm:ss AM``.

    Null when the text has another layout or names no real time (month 13, hour 00 on a
    12-hour clock, the 30th of February and so on). Fixed-width fields are cut by position
    once the layout has been checked, so only one regular expression runs per value.
    """
    month, day, year = _int_at(text, 1, 2), _int_at(text, 4, 2), _int_at(text, 7, 4)
    hour12, minute, second = _int_at(text, 12, 2), _int_at(text, 15, 2), _int_at(text, 18, 2)
    hour = hour12 % 12 + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0)
    valid = (
        text.rlike(US_TIMESTAMP_PATTERN)
        & hour12.between(1, 12)
        & (minute < 60)
        & (second < 60)
    )
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def month_key_from_us_date(text: Column) -> Column:
    """``yyyyMM`` cut by position from text starting ``MM?dd?yyyy``, with no validation.

    Characters 7-10 followed by characters 1-2; other layouts give whatever sits there.
    """
    return F.concat(F.substring(text, 7, 4), F.substring(text, 1, 2))


def year_month(ts: Column) -> Column:
    """``yyyyMM`` of a timestamp."""
    return F.date_format(ts, "yyyyMM")


def calendar_month(date_text: Column) -> Column:
    """``YYYY-MM``: the first seven characters of an ISO-style date string."""
    return F.substring(date_text, 1, 7)


def iso_day(text: Column) -> Column:
    """The date in the first ten characters, written ``YYYY-MM-DD``; null if there is none."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
