"""Property tests: the JVM column expressions against plain-Python versions of the same rules.

Each property draws a batch of made-up inputs and checks all of them in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_timestamp
from quarry.functions.text import fold_word, space_tokens, word_tokens
from quarry.schemas import CRIME_COLUMNS
from quarry.sources.incidents import record_lines, rejected_lines

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])

# Characters that make CSV and tokenizing interesting: separators, quotes, spaces of
# several kinds, a carriage return, letters of several scripts, marks, digits and symbols.
TRICKY = list(',"  \t\r') + list("abcXYZ019éßøÆ") + [" ", "́", "٠", "д", "Ж", "λ", "東", "京", "😀", "-", ".", "'"]


def csv_encode(field: str) -> str:
    """Quotes a field when it holds a comma or a quote, doubling inner quotes."""
    if "," in field or '"' in field:
        return '"' + field.replace('"', '""') + '"'
    return field


def java_split_on_space(line: str) -> list[str]:
    """Java's ``String.split(" ")``: trailing empty tokens dropped, one empty token for ""."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


fields = st.text(alphabet=TRICKY, max_size=6)
records = st.lists(st.lists(fields, min_size=22, max_size=22), min_size=1, max_size=25)
lines = st.lists(st.text(alphabet=TRICKY, max_size=30), min_size=1, max_size=40)


@SETTINGS
@given(records)
def test_csv_records_round_trip(spark, recs):
    text = [",".join(csv_encode(f) for f in rec) for rec in recs]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(text)], "src_file string, line_no int, line string")
    for strict in (False, True):
        got = {r["line_no"]: [r[c] for c in CRIME_COLUMNS] for r in record_lines(df, strict=strict).collect()}
        assert got == {i: rec for i, rec in enumerate(recs)}


@SETTINGS
@given(st.lists(st.lists(fields, min_size=1, max_size=30), min_size=1, max_size=25))
def test_csv_lines_of_other_widths_are_not_records(spark, recs):
    text = [",".join(csv_encode(f) for f in rec) for rec in recs]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(text)], "src_file string, line_no int, line string")
    for strict in (False, True):
        kept = {r["line_no"] for r in record_lines(df, strict=strict).collect()}
        assert kept == {i for i, rec in enumerate(recs) if len(rec) == 22}


def test_splitting_rejects_stray_quotes(spark):
    # Made-up lines, each padded to 22 fields: a single quote inside an unquoted field, text
    # after a closing quote, a well-formed quoted comma, two quotes inside a plain field, and a
    # stray quote before a cut quoted field.
    pad = "," * 19
    lines = ['a,b"c,d' + pad, 'a,"b"c,d' + pad, 'a,"b,c",d' + pad, 'a,b""c,d' + pad, "a,b,5\" PIPE" + "," * 18 + '"(41.8']
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "src_file string, line_no int, line string")
    for strict in (True, False):
        assert {r["line_no"]: r["case_number"] for r in record_lines(df, strict=strict).collect()} == {2: "b,c"}
    assert {r["line_no"]: r["reason"] for r in rejected_lines(df).collect()} == {0: "fields", 1: "fields", 2: "value", 3: "fields", 4: "fields"}


@SETTINGS
@given(lines)
def test_space_tokens_match_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [list(r.t) for r in df.select(space_tokens(F.col("s")).alias("t")).collect()]
    assert got == [java_split_on_space(t) for t in texts]


@SETTINGS
@given(lines)
def test_word_runs_match_unicode_categories(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [list(r.w) for r in df.select(F.transform(word_tokens(F.col("s")), fold_word).alias("w")).collect()]
    expected = [[w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t)] for t in texts]
    assert got == expected


US_LAYOUT = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M")


def python_us_timestamp(text: str):
    """The layout with two-digit fields, read by ``strptime``; None when it does not fit."""
    if not US_LAYOUT.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


stamps = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
    lambda d: d.replace(microsecond=0).strftime("%m/%d/%Y %I:%M:%S %p")
)
near_misses = st.text(alphabet="0123456789/: APM", min_size=20, max_size=24)


@SETTINGS
@given(st.lists(st.one_of(stamps, near_misses), min_size=1, max_size=40))
def test_us_timestamps_match_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_us_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [python_us_timestamp(t) for t in texts]
