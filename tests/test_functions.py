"""Column expressions on small, deliberately awkward inputs."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import csv_field, csv_fields_cover, csv_raw_fields, parse_us_timestamp, space_tokens, word_tokens
from quarry.functions.text import fold_text, fold_word
from quarry.schemas import CRIME_COLUMNS, CRIME_FIELDS, CRIME_HEADER, snake_case


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


CSV_LINES = [
    'a,b,c',
    'a,"b,c",d',
    'a,"say ""hi""",c',
    '"",x,',
    ',,',
    '',
    'a,"unterminated,c',
    'a,b"c,d',
    'a,"b"c,d',
    '"only one field"',
    'trailing,',
]


def test_csv_split_agrees_with_csv_module_on_well_formed_lines(spark):
    df = one_column(spark, CSV_LINES, "line")
    raw = csv_raw_fields(F.col("line"))
    rows = df.select(
        "line", csv_fields_cover(raw, F.col("line")).alias("ok"), F.transform(raw, lambda f: csv_field(F.array(f), 0)).alias("f")
    ).collect()
    for r in rows:
        well_formed = r.line not in ('a,"unterminated,c', 'a,b"c,d', 'a,"b"c,d')
        assert r.ok == well_formed, r.line
        if well_formed:
            expected = next(csv.reader([r.line])) if r.line else [""]
            assert list(r.f) == expected, r.line


def test_csv_field_past_the_end_is_null(spark):
    df = one_column(spark, ["a,b"], "line")
    raw = csv_raw_fields(F.col("line"))
    row = df.select(csv_field(raw, 1).alias("second"), csv_field(raw, 5).alias("sixth")).first()
    assert row.second == "b" and row.sixth is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/05/2019 12:30:00 AM", dt.datetime(2019, 1, 5, 0, 30)),
        ("01/05/2019 12:30:00 PM", dt.datetime(2019, 1, 5, 12, 30)),
        ("01/05/2019 01:00:59 PM", dt.datetime(2019, 1, 5, 13, 0, 59)),
        ("12/31/2023 11:59:59 PM", dt.datetime(2023, 12, 31, 23, 59, 59)),
        ("2019-01-05 13:00", None),
        ("02/30/2019 01:00:00 AM", None),
        ("13/01/2019 01:00:00 AM", None),
        ("01/05/2019 00:30:00 AM", None),
        ("01/05/2019 01:60:00 AM", None),
        ("01/05/2019 01:00:60 AM", None),
        ("1/5/2019 01:00:00 AM", None),
        ("01/05/2019 01:00:00 am", None),
        ("", None),
        (None, None),
    ],
)
def test_us_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_us_timestamp(F.col("s")).alias("t")).first().t
    assert got == expected
    assert dict(df.select(parse_us_timestamp(F.col("s")).alias("t")).dtypes)["t"] == "timestamp_ntz"


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("b  ", ["b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("x\r", ["x\r"]),
        ("x y z", ["x y", "z"]),
    ],
)
def test_space_tokens_follow_java_split(spark, line, tokens):
    got = one_column(spark, [line]).select(space_tokens(F.col("s")).alias("t")).first().t
    assert list(got) == tokens


def test_word_tokens_unicode(spark):
    # Made-up line mixing scripts, marks, digits, emoji and odd spaces.
    line = "Héllo, WORLD!! naïve café 東京 Ἀθῆναι x2 😀 éte\ttab"
    got = one_column(spark, [line]).select(F.transform(word_tokens(F.col("s")), fold_word).alias("w")).first().w
    assert list(got) == ["héllo", "world", "naïve", "café", "東京", "ἀθῆναι", "x2", "éte", "tab"]


def test_fold_text_trims_and_lowers(spark):
    got = one_column(spark, ["  Mary\t", "MARY", None]).select(fold_text(F.col("s")).alias("f")).collect()
    assert [r.f for r in got] == ["mary", "mary", None]


def test_crime_schema_names():
    assert len(CRIME_FIELDS) == 22 and CRIME_HEADER.split(",")[0] == "ID"
    assert CRIME_COLUMNS[13] == "community_area" and snake_case("X Coordinate") == "x_coordinate"
