"""The report programs end to end: raw text in, report files or a catalog table out."""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest
from pyspark.errors import AnalysisException

from fixtures import (
    CUSTOMERS,
    EXPECTED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT_LINES,
    crime_file_lines,
    write_lines,
)
from quarry import jobs


def read_parts(path: str, opener=open) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with opener(f, "rt", encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


@pytest.fixture()
def retail_inputs(scratch):
    return {
        "base": scratch,
        "orders": write_lines(scratch, "orders", ORDERS),
        "order_items": write_lines(scratch, "order_items", ORDER_ITEMS),
        "customers": write_lines(scratch, "customers", CUSTOMERS),
    }


def test_daily_revenue_complete_writes_bracketed_rows_by_date(spark, retail_inputs, scratch):
    out = os.path.join(scratch, "out")
    jobs.daily_revenue_complete_job(spark, retail_inputs["base"], out)
    assert read_parts(out) == ["[2013-07-25,499.97]", "[2013-07-26,204.99]"]
    # A second run replaces the earlier output.
    jobs.daily_revenue_complete_job(spark, retail_inputs["base"], out)
    assert read_parts(out) == ["[2013-07-25,499.97]", "[2013-07-26,204.99]"]


def test_daily_revenue_complete_fails_on_missing_input(spark, scratch):
    with pytest.raises(AnalysisException):
        jobs.daily_revenue_complete_job(spark, os.path.join(scratch, "nowhere"), os.path.join(scratch, "out"))


def test_daily_revenue_all_through_sql_views(spark, retail_inputs, scratch):
    out = os.path.join(scratch, "out")
    jobs.daily_revenue_all_job(spark, retail_inputs["orders"], retail_inputs["order_items"], out)
    assert read_parts(out) == ["[2013-07-25,899.95]", "[2013-07-26,504.97]"]


def test_refuses_to_replace_its_own_input(spark, retail_inputs):
    with pytest.raises(ValueError):
        jobs.daily_revenue_all_job(
            spark, retail_inputs["orders"], retail_inputs["order_items"], retail_inputs["orders"]
        )
    assert read_parts(retail_inputs["orders"]) == ORDERS


def test_refuses_inputs_under_other_names_of_their_path(spark, scratch, monkeypatch):
    notes = write_lines(scratch, "my notes", ["a b"])
    monkeypatch.chdir(scratch)
    work = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    for output in (notes, f"file:{notes}", f"file://{notes}/../my notes", scratch, os.path.relpath(notes, work)):
        with pytest.raises(ValueError):
            jobs.word_count_job(spark, notes, output)
    assert read_parts(notes) == ["a b"]


def test_fixed_schema_reader_keeps_strings_and_fails_on_blank_lines(spark, scratch):
    orders = write_lines(scratch, "kept", ["7,2013-07-28,5,COMPLETE\r", "8, x ,5,"])
    assert [tuple(r) for r in jobs.read_orders(spark, orders).collect()] == [(7, "2013-07-28", 5, "COMPLETE\r"), (8, " x ", 5, None)]
    with pytest.raises(Exception):
        jobs.read_orders(spark, write_lines(scratch, "blank", ["7,2013-07-28,5,COMPLETE", "", "8,x,5,CLOSED"])).collect()


def test_positional_reader_fails_on_bad_number(spark, scratch):
    bad = write_lines(scratch, "orders", ORDERS + ["7,2013-07-28,not-a-number,COMPLETE"])
    with pytest.raises(Exception):
        jobs.read_orders(spark, bad).collect()


def test_positional_reader_fails_on_wrong_field_count(spark, scratch):
    bad = write_lines(scratch, "orders", ORDERS + ["7,2013-07-28,5"])
    with pytest.raises(Exception):
        jobs.read_orders(spark, bad).collect()


def test_inactive_customers_single_sorted_file(spark, retail_inputs, scratch):
    out = os.path.join(scratch, "inactive")
    jobs.inactive_customers_job(spark, retail_inputs["customers"], retail_inputs["orders"], out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert read_parts(out) == [f"{l}, {f}" for l, f in EXPECTED["inactive_customers"]]
    with pytest.raises(AnalysisException):
        jobs.inactive_customers_job(spark, retail_inputs["customers"], retail_inputs["orders"], out)


def test_monthly_crime_counts_single_gzip_file(spark, scratch):
    incidents = write_lines(scratch, "crimes", crime_file_lines() + crime_file_lines()[:1])
    out = os.path.join(scratch, "monthly")
    jobs.monthly_crime_counts_job(spark, incidents, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1 and parts[0].endswith(".gz")
    expected = [f"{m}\t{c}\t{t}" for m, c, t in EXPECTED["monthly_crime_counts"]]
    assert read_parts(out, gzip.open) == expected
    with pytest.raises(AnalysisException):
        jobs.monthly_crime_counts_job(spark, incidents, out)


@pytest.mark.parametrize(
    "job,expected",
    [
        (jobs.top_crime_types_ranked_job, EXPECTED["top_crime_types_ranked"]),
        (jobs.top_crime_types_limit_job, EXPECTED["top_crime_types_limit"]),
    ],
)
def test_top_crime_types_json_lines(spark, scratch, job, expected):
    incidents = write_lines(scratch, "crimes", crime_file_lines())
    out = os.path.join(scratch, "top")
    job(spark, incidents, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    rows = [json.loads(line) for line in read_parts(out)]
    assert [(r["crime_type"], r["cnt"]) for r in rows] == expected


def test_word_count_tab_separated(spark, scratch):
    src = write_lines(scratch, "notes", TEXT_LINES)
    out = os.path.join(scratch, "wc")
    jobs.word_count_job(spark, src, out)
    got = sorted(tuple(line.rsplit("\t", 1)) for line in read_parts(out))
    # The tab inside "a<TAB>b" stays part of the word; the count is after the last tab.
    assert got == sorted((w, str(c)) for w, c in EXPECTED["word_count"])


def test_word_count_fails_on_missing_input(spark, scratch):
    with pytest.raises(AnalysisException):
        jobs.word_count_job(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "wc"))


def test_daily_product_revenue_replaces_catalog_table(spark, retail_inputs, scratch):
    db = "quarry_job_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/warehouse'")
    try:
        jobs.read_orders(spark, retail_inputs["orders"]).write.saveAsTable(f"{db}.orders")
        jobs.read_order_items(spark, retail_inputs["order_items"]).write.saveAsTable(f"{db}.order_items")
        spark.createDataFrame(PRODUCTS, "product_id bigint, product_name string").write.saveAsTable(f"{db}.products")
        spark.sql(f"CREATE TABLE {db}.total_rev (order_date string, product_name string, daily_rev double) USING parquet")
        spark.sql(f"INSERT INTO {db}.total_rev VALUES ('1999-01-01', 'stale row', 1.0)")
        jobs.daily_product_revenue_job(spark, db)
        got = [tuple(r) for r in spark.table(f"{db}.total_rev").collect()]
        assert sorted(got) == sorted(EXPECTED["daily_product_revenue"])
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")


def test_profiles():
    assert set(jobs.PROFILES) == {"dev", "prod"}
    with pytest.raises(ValueError):
        jobs.session("staging")


def _lines_table(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no int, line string")


def test_parse_incidents_writes_records_and_quarantine(spark, scratch):
    from fixtures import crime_line
    from quarry.schemas import CRIME_HEADER

    # Made-up export with a cut line, a bad date, a stray quote and an empty line.
    lines = crime_file_lines() + [
        "3000000001,AA1,01/05/2015 07:44",
        crime_line(99, "2015-01-05 19:44", "THEFT", "STREET"),
        'x,"y',
        "",
        CRIME_HEADER,
    ]
    path = write_lines(scratch, "exports", lines)
    assert jobs.main(["parse-incidents", path, "quarry_parsed_records", "quarry_parse_rejects"]) == 0
    try:
        assert spark.table("quarry_parsed_records").count() == len(crime_file_lines()) - 1
        reasons = sorted(r.reason for r in spark.table("quarry_parse_rejects").collect())
        assert reasons == ["empty", "fields", "fields", "value"]
    finally:
        spark.sql("DROP TABLE IF EXISTS quarry_parsed_records")
        spark.sql("DROP TABLE IF EXISTS quarry_parse_rejects")


def test_upsert_incidents_never_replaces_newer_version(spark, scratch):
    from compare import same_bag, spark_rows
    from fixtures import crime_line
    from quarry.plans import incidents
    from quarry.sinks import incident_table

    first = {"a.csv": crime_file_lines()}
    second = {
        "b.csv": [
            crime_file_lines()[0],
            crime_line(1, "01/05/2015 07:44:00 PM", "BURGLARY", "RESIDENCE", updated="03/01/2017 01:00:00 PM"),
            crime_line(2, "01/05/2015 07:44:00 PM", "ARSON", "RESIDENCE", updated="01/01/2015 01:00:00 PM"),
        ]
    }
    table = os.path.join(scratch, "current")
    for i, batch in enumerate((first, second)):
        path = os.path.join(scratch, f"batch{i}")
        _lines_table(spark, batch).write.parquet(path)
        # Each batch runs twice, as after a failure.
        assert jobs.upsert_incidents_job(spark, path, table, i) == i
        assert jobs.upsert_incidents_job(spark, path, table, i) == i
    with pytest.raises(ValueError):
        jobs.upsert_incidents_job(spark, path, table, 0)
    got = spark_rows(incident_table.current_incidents(spark, table))
    expected = spark_rows(incidents.latest_crime_records(_lines_table(spark, {**first, **second})))
    assert same_bag(got, expected)
    by_id = {r[0]: r for r in got}
    assert by_id[1][2] == "BURGLARY" and by_id[2][2] == "THEFT" and by_id[2][6] == 2


def test_dedupe_orders_job_writes_a_table(spark, scratch):
    orders = write_lines(scratch, "orders", ORDERS + ORDERS[:2])
    jobs.dedupe_orders_job(spark, orders, "quarry_unique_orders")
    try:
        assert spark.table("quarry_unique_orders").count() == len(ORDERS)
    finally:
        spark.sql("DROP TABLE IF EXISTS quarry_unique_orders")


def test_quoted_csv_reader_matches_record_parser(spark, scratch):
    from compare import same_bag, spark_rows
    from quarry.sources.incidents import read_incident_csv, record_lines

    lines = crime_file_lines()
    # Made-up file: a header repeated mid-file and an empty quoted field.
    extra = lines[1].replace("AA1,", '"",', 1)
    path = write_lines(scratch, "crimes", lines + [lines[0], extra])
    got = spark_rows(read_incident_csv(spark, path))
    table = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines + [lines[0], extra])], "src_file string, line_no int, line string")
    expected = spark_rows(record_lines(table).drop("src_file", "line_no"))
    assert same_bag(got, expected)
    assert any(r[1] == "" for r in got)


def test_analyses_accept_records_split_once(spark, scratch):
    from compare import same_bag, spark_rows
    from quarry.plans import incidents

    path, split = os.path.join(scratch, "lines"), os.path.join(scratch, "split")
    _lines_table(spark, {"a.csv": crime_file_lines() + [""], "b.csv": crime_file_lines()}).write.parquet(path)
    jobs.split_incidents_job(spark, path, split)
    raw, records = spark.read.parquet(path), spark.read.parquet(split)
    for analysis in (
        incidents.monthly_crime_counts,
        incidents.top_crime_types_ranked,
        incidents.latest_crime_records,
        incidents.crime_field_completeness,
        incidents.yearly_crime_counts,
    ):
        assert same_bag(spark_rows(analysis(records)), spark_rows(analysis(raw))), analysis.__name__


def test_inactive_customers_write_missing_names_as_null(spark, scratch):
    # Made-up customers: one with an empty last name, which the positional reader reads as
    # null; it sorts first and is written as the word null.
    customers = write_lines(scratch, "customers", CUSTOMERS + ["9,Zed,,x,y"])
    orders = write_lines(scratch, "orders", ORDERS)
    out = os.path.join(scratch, "inactive")
    jobs.inactive_customers_job(spark, customers, orders, out)
    lines = read_parts(out)
    assert lines[0] == "null, Zed"
    assert lines[1:] == [f"{l}, {f}" for l, f in EXPECTED["inactive_customers"]]
