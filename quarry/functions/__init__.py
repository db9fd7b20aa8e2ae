"""Column expressions: CSV splitting, date layouts, tokenizers and row rendering."""

from quarry.functions.csv import csv_field, csv_fields_cover, csv_is_record, csv_raw_fields, csv_unquote
from quarry.functions.dates import (
    calendar_month,
    month_key_from_us_date,
    parse_us_timestamp,
    year_month,
)
from quarry.functions.render import bracketed, delimited
from quarry.functions.text import fold_text, fold_word, space_tokens, word_tokens

__all__ = [
    "bracketed",
    "calendar_month",
    "csv_field",
    "csv_fields_cover",
    "csv_is_record",
    "csv_raw_fields",
    "csv_unquote",
    "delimited",
    "fold_text",
    "fold_word",
    "month_key_from_us_date",
    "parse_us_timestamp",
    "space_tokens",
    "word_tokens",
    "year_month",
]
