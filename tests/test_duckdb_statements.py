"""Every analysis with a DuckDB statement returns the same rows as that statement.

DuckDB runs the statement over the same Parquet tables, registered as views named after
them, on the regular tables and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import bag_diff, same_bag, spark_rows
from quarry import reports, tables
from quarry.plans import duckdb_sql, duckdb_sql_names

TABLES = ["shop_orders", "order_items", "products", "categories", "customers", "crime_lines", "text_lines"]
FOLDERS = ["sf0.01", "odd"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", duckdb_sql_names())
def test_matches_duckdb_statement(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    cols, expected = duckdb_rows(base, duckdb_sql(name))
    df = getattr(reports if hasattr(reports, name) else tables, name)(spark, base)
    assert df.columns == cols
    got = spark_rows(df)
    assert expected, "the statement should return rows on these tables"
    assert same_bag(got, expected), bag_diff(got, expected)
