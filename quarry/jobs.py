"""Command-line programs: read the raw inputs, run one analysis, write its report.

Run ``python -m quarry.jobs <program> <args>`` (or through ``spark-submit``). Each program
reads whole directories, lets a missing input fail the job with Spark's own error, and
writes with an explicit save mode: reports that are refreshed replace the earlier output,
one-off extracts refuse to overwrite an existing path.

=========================  ==========================================================
program                    arguments
=========================  ==========================================================
daily-revenue-complete     INPUT_BASE OUTPUT (reads INPUT_BASE/orders, INPUT_BASE/order_items)
daily-revenue-all          ORDERS ORDER_ITEMS OUTPUT
daily-product-revenue      DATABASE (tables orders, order_items, products, total_rev)
inactive-customers         CUSTOMERS ORDERS OUTPUT
monthly-crime-counts       INCIDENTS OUTPUT
top-crime-types-ranked     INCIDENTS OUTPUT
top-crime-types-limit      INCIDENTS OUTPUT
word-count                 PROFILE INPUT OUTPUT
parse-incidents            EXPORTS RECORDS_TABLE QUARANTINE_TABLE
split-incidents            LINES OUTPUT
upsert-incidents           LINES TABLE_PATH BATCH_NUMBER
dedupe-orders              ORDERS TABLE
incident-history           TABLES NEW_TABLE
text-search-index          TABLES NEW_TABLE
sales-facts                TABLES NEW_TABLE (and NEW_TABLE_rejected)
=========================  ==========================================================

``EXPORTS`` is a folder of raw incident files and ``LINES`` a Parquet table of their lines
``(src_file, line_no, line)``. ``TABLES`` is a folder of Parquet tables (see ``quarry.reports``).
``RECORDS_TABLE``, ``QUARANTINE_TABLE`` and ``TABLE`` are catalog tables, replaced by each run;
``NEW_TABLE`` must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.plans import incidents, retail, text
from quarry.schemas import CRIME_HEADER, CUSTOMER_NAME_FIELDS, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from quarry.sinks import incident_table
from quarry.sinks.files import (
    FAIL_IF_EXISTS,
    OVERWRITE,
    insert_overwrite,
    refuse_overwriting_inputs,
    write_delimited,
    write_json_lines,
    write_lines,
    write_row_text,
)
from quarry.sources.catalog import scan_catalog_table, sql_over_views
from quarry.sources.incidents import record_lines, rejected_lines, typed_records
from quarry.sources.text import scan_delimited_typed, scan_fields_by_position, scan_text, scan_text_with_source

# Session settings per run profile: "dev" runs in this process, "prod" takes the cluster
# manager and resources from spark-submit.
PROFILES = {
    "dev": {"spark.master": "local[*]"},
    "prod": {},
}


def session(profile: str = "prod", app_name: str = "quarry") -> SparkSession:
    """A Spark session configured for a run profile."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}")
    builder = SparkSession.builder.appName(app_name)
    for key, value in PROFILES[profile].items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders from headerless comma-separated text under their fixed schema."""
    return scan_delimited_typed(spark, path, ORDERS_SCHEMA)


def read_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Order items from headerless comma-separated text under their fixed schema."""
    return scan_delimited_typed(spark, path, ORDER_ITEMS_SCHEMA)


def read_customer_names(spark: SparkSession, path: str) -> DataFrame:
    """Id, first and last name by position from customer records of any width."""
    return scan_fields_by_position(spark, path, CUSTOMER_NAME_FIELDS)


def read_incident_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw incident CSV lines with the file they came from."""
    return scan_text_with_source(spark, path)


def daily_revenue_complete_job(spark: SparkSession, input_base: str, output: str) -> None:
    """Revenue per date over COMPLETE orders, written as ``[order_date,total_rev]`` lines."""
    base = input_base.rstrip("/")
    result = retail.daily_revenue_complete(
        read_orders(spark, f"{base}/orders"), read_order_items(spark, f"{base}/order_items")
    )
    write_row_text(result, output, OVERWRITE, [f"{base}/orders", f"{base}/order_items"])


def daily_revenue_all_job(spark: SparkSession, orders_path: str, items_path: str, output: str) -> None:
    """Revenue per date over all orders, in SQL over named views, as ``[order_date,total_rev]``."""
    views = {"orders": read_orders(spark, orders_path), "order_items": read_order_items(spark, items_path)}
    result = sql_over_views(spark, views, retail.DAILY_REVENUE_ALL_VIEWS_SQL)
    write_row_text(result, output, OVERWRITE, [orders_path, items_path])


def daily_product_revenue_job(
    spark: SparkSession, database: str | None = None, target: str = "total_rev"
) -> None:
    """Replaces the rows of catalog table ``target`` with revenue per date and product name."""
    result = retail.daily_product_revenue(
        scan_catalog_table(spark, "orders", database),
        scan_catalog_table(spark, "order_items", database),
        scan_catalog_table(spark, "products", database),
    )
    insert_overwrite(result, f"{database}.{target}" if database else target)


def inactive_customers_job(spark: SparkSession, customers_path: str, orders_path: str, output: str) -> None:
    """Customers without orders as one file of ``lname, fname`` lines, sorted by name."""
    result = retail.inactive_customers(read_customer_names(spark, customers_path), read_orders(spark, orders_path))
    write_delimited(result, output, ", ", mode=FAIL_IF_EXISTS, single_file=True)


def monthly_crime_counts_job(spark: SparkSession, incidents_path: str, output: str) -> None:
    """Incidents per month and type as one gzipped file of ``month<TAB>count<TAB>type`` lines."""
    result = incidents.monthly_crime_counts(read_incident_lines(spark, incidents_path), CRIME_HEADER)
    write_delimited(result, output, "\t", mode=FAIL_IF_EXISTS, compression="gzip", single_file=True)


def top_crime_types_ranked_job(spark: SparkSession, incidents_path: str, output: str) -> None:
    """Types ranking third or better at RESIDENCE, ties kept, as one JSON-lines file."""
    result = incidents.top_crime_types_ranked(read_incident_lines(spark, incidents_path))
    write_json_lines(result, output, FAIL_IF_EXISTS, single_file=True)


def top_crime_types_limit_job(spark: SparkSession, incidents_path: str, output: str) -> None:
    """The three most frequent types at RESIDENCE as one JSON-lines file, count descending."""
    result = incidents.top_crime_types_limit(read_incident_lines(spark, incidents_path))
    write_json_lines(result, output, FAIL_IF_EXISTS, single_file=True)


def word_count_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Occurrences of each space-separated token as ``word<TAB>cnt`` lines."""
    lines = scan_text(spark, input_path)
    result = text.word_count(lines, line="value")
    write_lines(result.select(F.concat_ws("\t", "word", F.col("cnt").cast("string"))), output, OVERWRITE, inputs=[input_path])


def parse_incidents_job(spark: SparkSession, exports: str, records_table: str, quarantine_table: str) -> None:
    """Typed incident records from a folder of raw export files into one catalog table and
    rejected lines, with the reason, into another; header lines are dropped wherever they occur."""
    lines = read_incident_lines(spark, exports)
    typed_records(lines).write.mode("overwrite").saveAsTable(records_table)
    rejected_lines(lines).write.mode("overwrite").saveAsTable(quarantine_table)


def split_incidents_job(spark: SparkSession, lines_path: str, output: str) -> None:
    """Record lines split once into their 22 text fields, kept with file and line number,
    as Parquet at ``output``. Every incident analysis accepts this in place of raw lines,
    so repeated reports skip the per-line parsing."""
    records = record_lines(spark.read.parquet(lines_path))
    refuse_overwriting_inputs(spark, output, [lines_path])
    records.write.mode(OVERWRITE).parquet(output)


def upsert_incidents_job(spark: SparkSession, lines_path: str, table: str, batch_number: int | None = None) -> int:
    """Upserts the newest version of every incident in a batch of lines into ``table``;
    a stored version newer than the incoming one is kept. A batch run again under the same
    number replaces what it wrote. Returns the slice written."""
    lines = spark.read.parquet(lines_path)
    batch = incidents.newest_versions(incidents.valid_versions(lines), incidents.line_number_ref(F.col("line_no")))
    return incident_table.upsert(spark, batch, table, batch_number)


def dedupe_orders_job(spark: SparkSession, orders_path: str, table: str) -> None:
    """Orders without exact repeated rows, written as a catalog table."""
    retail.dedupe_orders(read_orders(spark, orders_path)).write.mode("overwrite").saveAsTable(table)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry.jobs", description="Run one report program.")
    sub = parser.add_subparsers(dest="program", required=True)
    for name, args in [
        ("daily-revenue-complete", ["input_base", "output"]),
        ("daily-revenue-all", ["orders", "order_items", "output"]),
        ("daily-product-revenue", ["database"]),
        ("inactive-customers", ["customers", "orders", "output"]),
        ("monthly-crime-counts", ["incidents", "output"]),
        ("top-crime-types-ranked", ["incidents", "output"]),
        ("top-crime-types-limit", ["incidents", "output"]),
        ("word-count", ["profile", "input", "output"]),
        ("parse-incidents", ["exports", "records_table", "quarantine_table"]),
        ("split-incidents", ["lines", "output"]),
        ("upsert-incidents", ["lines", "table", "batch_number"]),
        ("dedupe-orders", ["orders", "table"]),
        ("incident-history", ["tables", "new_table"]),
        ("text-search-index", ["tables", "new_table"]),
        ("sales-facts", ["tables", "new_table"]),
    ]:
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
    ns = parser.parse_args(argv)
    spark = session(getattr(ns, "profile", "prod"), f"quarry {ns.program}")
    if ns.program == "daily-revenue-complete":
        daily_revenue_complete_job(spark, ns.input_base, ns.output)
    elif ns.program == "daily-revenue-all":
        daily_revenue_all_job(spark, ns.orders, ns.order_items, ns.output)
    elif ns.program == "daily-product-revenue":
        daily_product_revenue_job(spark, ns.database)
    elif ns.program == "inactive-customers":
        inactive_customers_job(spark, ns.customers, ns.orders, ns.output)
    elif ns.program == "monthly-crime-counts":
        monthly_crime_counts_job(spark, ns.incidents, ns.output)
    elif ns.program == "top-crime-types-ranked":
        top_crime_types_ranked_job(spark, ns.incidents, ns.output)
    elif ns.program == "top-crime-types-limit":
        top_crime_types_limit_job(spark, ns.incidents, ns.output)
    elif ns.program == "word-count":
        word_count_job(spark, ns.input, ns.output)
    elif ns.program == "parse-incidents":
        parse_incidents_job(spark, ns.exports, ns.records_table, ns.quarantine_table)
    elif ns.program == "split-incidents":
        split_incidents_job(spark, ns.lines, ns.output)
    elif ns.program == "upsert-incidents":
        upsert_incidents_job(spark, ns.lines, ns.table, int(ns.batch_number))
    elif ns.program == "dedupe-orders":
        dedupe_orders_job(spark, ns.orders, ns.table)
    elif ns.program == "incident-history":
        tables.incident_history(spark, ns.tables, ns.new_table)
    elif ns.program == "text-search-index":
        tables.text_search_index(spark, ns.tables, ns.new_table)
    elif ns.program == "sales-facts":
        tables.sales_facts(spark, ns.tables, ns.new_table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
