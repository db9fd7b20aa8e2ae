"""Baskets, ranks and derived tables on small tables made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from compare import bag_diff, same_bag, spark_rows
from quarry import tables
from quarry.operators.ranking import values_at
from quarry.plans import baskets, customers, patterns
from quarry.sources.tables import read_table

from fixtures import crime_line


@pytest.mark.parametrize("at_once", [1, 3, 100])
def test_pair_counts_of_baskets_cut_into_parts(spark, at_once):
    pick = random.Random(at_once)
    sets = [sorted(pick.sample(range(20), pick.randint(1, 12))) for _ in range(60)] + [list(range(20))]
    expected: dict = {}
    for products in sets:
        for pair in combinations(products, 2):
            expected[pair] = expected.get(pair, 0) + 1
    found = baskets.pair_counts(spark.createDataFrame([(s,) for s in sets], "products array<long>"), at_once)
    assert {(r["a"], r["b"]): r["both"] for r in found.collect()} == expected


def test_recommendations_are_alike_with_and_without_matrix(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    args = [read_table(spark, base, name) for name in ("shop_orders", "order_items", "products")]
    matrix, joined = (spark_rows(baskets.product_recommendations(*args, matrix_products=n)) for n in (2000, 5))
    assert matrix and same_bag(matrix, joined), bag_diff(matrix, joined)


def test_values_at_places_of_sorted_groups(spark):
    pick = random.Random(3)
    rows = [("a", pick.randint(0, 50)) for _ in range(500)] + [("b", 7)] * 200 + [("c", n) for n in range(3)]
    found = values_at(spark.createDataFrame(rows, "name string, value long").repartition(6), "name", "value", [1, 2, 3, 100, 101, 500])
    by_name = {name: sorted(v for n, v in rows if n == name) for name in "abc"}
    assert found == {(name, place): values[place - 1] for name, values in by_name.items() for place in (1, 2, 3, 100, 101, 500) if place <= len(values)}


def test_customer_analyses_without_orders(spark):
    orders = spark.createDataFrame([(1, "no date", 5, "COMPLETE"), (2, None, 5, "CLOSED")], "order_id long, order_date string, order_customer_id long, order_status string")
    items = spark.createDataFrame([], "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_quantity int, order_item_subtotal decimal(18,2)")
    products = spark.createDataFrame([(1,)], "product_id long")
    assert customers.customer_rfm_scores(orders, items).collect() == []
    assert customers.repeat_purchase_rate(orders).collect() == []
    assert customers.rolling_active_customers(orders).collect() == []
    assert baskets.products_bought_together(orders, items).collect() == []
    assert baskets.product_recommendations(orders, items, products).collect() == []


def test_suggested_names(spark):
    names = ["Miller"] * 5 + ["Milller", "Mller", "Mlller", " MILLRE ", "Muller", "Muller", "Millerss", "", None, "Mi", "Im", "Im", "i", "i", "i", "é", "é"]
    table = spark.createDataFrame(list(enumerate(names)), "customer_id long, customer_lname string")
    found = {row["lname"]: row["suggestion"] for row in customers.misspelled_customers(table).collect()}
    assert found == {"milller": "miller", "mller": "miller", "millre": "miller", "muller": "miller", "mlller": "miller", "mi": "i", "im": "i", "é": "i"}


def test_every_item_is_a_fact_or_rejected(spark, data_dir):
    base = f"{data_dir}/odd"
    facts = tables.sales_facts(spark, base, "facts_for_test")
    rejected = spark.table("facts_for_test_rejected")
    items = {row[0] for row in read_table(spark, base, "order_items").select("order_item_id").collect()}
    good, bad = ([row[0] for row in t.select("order_item_id").collect()] for t in (facts, rejected))
    assert sorted(good + bad) == sorted(items) and bad
    orders = {row[0] for row in read_table(spark, base, "shop_orders").select("order_id").collect()}
    parent = dict(read_table(spark, base, "order_items").select("order_item_id", "order_item_order_id").collect())
    assert {i for i, reason in rejected.collect() if reason == "order"} == {i for i in items if parent[i] not in orders}


def test_history_joins_equal_versions(spark):
    """Invented versions of one incident: two equal ones, a repeated line, then another type."""
    updated = ["01/02/2020 01:00:00 AM", "01/03/2020 01:00:00 AM", "01/03/2020 01:00:00 AM", "01/05/2020 01:00:00 PM"]
    rows = [("f", i, crime_line(9, "01/01/2020 01:00:00 AM", kind, "STREET", when)) for i, (when, kind) in enumerate(zip(updated, ["A", "A", "A", "B"]))]
    found = patterns.incident_history(spark.createDataFrame(rows, "src_file string, line_no int, line string")).orderBy("valid_from").collect()
    assert [(r["primary_type"], r["arrest"], str(r["valid_from"]), str(r["valid_to"])) for r in found] == [
        ("A", False, "2020-01-02 01:00:00", "2020-01-05 13:00:00"),
        ("B", False, "2020-01-05 13:00:00", "None"),
    ]
