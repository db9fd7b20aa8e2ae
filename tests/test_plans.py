"""Analyses on hand-made inputs with known answers, and plan-shape checks."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import same_bag, spark_rows
from fixtures import CRIMES, CUSTOMERS, EXPECTED, ORDER_ITEMS, ORDERS, PRODUCTS, crime_file_lines, crime_line
from quarry.plans import incidents, retail
from quarry.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from quarry.sources.incidents import record_lines


def _split(line, types):
    out = []
    for v, t in zip(line.split(","), types):
        out.append(None if v == "" else (int(v) if t == "int" else Decimal(v) if t == "dec" else v))
    return tuple(out)


@pytest.fixture()
def retail_frames(spark):
    orders = spark.createDataFrame([_split(l, ["int", "str", "int", "str"]) for l in ORDERS], ORDERS_SCHEMA)
    items = spark.createDataFrame(
        [_split(l, ["int", "int", "int", "int", "dec", "dec"]) for l in ORDER_ITEMS], ORDER_ITEMS_SCHEMA
    )
    products = spark.createDataFrame([(p, 1, n) for p, n in PRODUCTS], "product_id bigint, product_category_id bigint, product_name string")
    customers = spark.createDataFrame(
        [(int(c.split(",")[0]), c.split(",")[1], c.split(",")[2]) for c in CUSTOMERS],
        "customer_id bigint, customer_fname string, customer_lname string",
    )
    return orders, items, products, customers


@pytest.fixture()
def crime_frame(spark):
    lines = crime_file_lines()
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "src_file string, line_no int, line string")


def test_retail_golden(retail_frames):
    orders, items, products, customers = retail_frames
    assert spark_rows(retail.daily_revenue_complete(orders, items)) == EXPECTED["daily_revenue_complete"]
    assert spark_rows(retail.daily_revenue_all(orders, items)) == EXPECTED["daily_revenue_all"]
    assert spark_rows(retail.daily_product_revenue(orders, items, products)) == EXPECTED["daily_product_revenue"]
    assert spark_rows(retail.inactive_customers(customers, orders)) == EXPECTED["inactive_customers"]


def test_repeated_order_row_counts_items_again(spark, retail_frames):
    orders, items, _, _ = retail_frames
    doubled = orders.union(orders.where("order_id = 1"))
    rows = dict(spark_rows(retail.daily_revenue_complete(doubled, items)))
    assert rows["2013-07-25"] == pytest.approx(2 * 499.97)
    # The de-duplicating reports count the copy once.
    by_status = {(d, s): (r, n) for d, s, r, n in spark_rows(retail.daily_revenue_by_status(doubled, items.union(items)))}
    assert by_status[("2013-07-25", "COMPLETE")] == (pytest.approx(499.97), 2)


def test_incidents_golden(crime_frame):
    assert spark_rows(incidents.monthly_crime_counts(crime_frame)) == EXPECTED["monthly_crime_counts"]
    assert spark_rows(incidents.top_crime_types_ranked(crime_frame)) == EXPECTED["top_crime_types_ranked"]
    assert spark_rows(incidents.top_crime_types_limit(crime_frame)) == EXPECTED["top_crime_types_limit"]


def test_lines_without_the_location_are_not_split(spark):
    header = crime_file_lines()[0]
    # Made-up lines: a quoted field, doubled quotes, a location named elsewhere in the line, and lines that are no records.
    places = ["RESIDENCE", 'THE "OLD" MILL', "RESIDENCE PORCH", "STREET", ""]
    lines = [crime_line(i, "01/05/2015 07:44:00 PM", "THEFT", place) for i, place in enumerate(places)]
    lines.append(lines[0].replace(",RESIDENCE,", ',"RESIDENCE",'))
    lines += [crime_line(9, "01/05/2015 07:44:00 PM", "RESIDENCE", "STREET"), "RESIDENCE", "", None, header, lines[0] + ",RESIDENCE"]
    frame = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)], "src_file string, line_no int, line string")
    for location, expected in {"RESIDENCE": 2, 'THE "OLD" MILL': 1, "": 1, "MILL": None}.items():
        found = incidents.type_counts_at(frame, location)
        assert spark_rows(found) == ([("THEFT", expected)] if expected else []), location
        assert spark_rows(incidents.type_counts_at(record_lines(frame), location)) == spark_rows(found)
    plan = incidents.type_counts_at(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Contains(line")


def test_quoted_location_is_not_residence(crime_frame):
    rows = dict(spark_rows(incidents.crime_type_location_counts(crime_frame).select("location", "cnt")
                           .groupBy("location").agg(F.sum("cnt"))))
    assert rows["SCHOOL, PUBLIC, BUILDING"] == 1
    assert sum(c for _, _, _, c in CRIMES) == sum(rows.values())


def test_customer_identity_groups_are_transitive(spark):
    # Made-up customers: 1-2 share an email, 2-3 share a postal identity (case and spaces differ),
    # 4 shares nothing, 5-6 share an email, 7 has nulls only.
    rows = [
        (1, "Ann", "Lee", "a@x", "1 Main St", "00001"),
        (2, "Bo", "Kim", "a@x", "2 Oak Rd", "00002"),
        (3, " bo", "KIM ", "b@x", "2 oak rd", "00002"),
        (4, "Cy", "Ng", "c@x", "3 Elm", "00003"),
        (5, "Di", "Po", "d@x", None, None),
        (6, "Ed", "Qu", "d@x", "4 Ash", "00004"),
        (7, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "customer_id bigint, customer_fname string, customer_lname string, customer_email string, customer_street string, customer_zipcode string"
    )
    got = {r[0]: (r[1], r[2]) for r in spark_rows(retail.customer_identity_groups(df))}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_customer_identity_groups_long_chain(spark):
    # Made-up chain 1-2-3-...-12: odd customers share an email with the next one and even
    # customers a postal identity with the next one, so all twelve form one group.
    data = []
    for i in range(1, 13):
        email = f"link{i}" if i % 2 else f"link{i - 1}"
        postal = (f"p{i // 2}", "x", "s", "z")
        data.append((i, postal[0], postal[1], email, postal[2], postal[3]))
    df = spark.createDataFrame(
        data, "customer_id bigint, customer_fname string, customer_lname string, customer_email string, customer_street string, customer_zipcode string"
    )
    got = spark_rows(retail.customer_identity_groups(df))
    expected = _union_find(data)
    assert {r[0]: (r[1], r[2]) for r in got} == expected


def test_components_on_a_long_path(spark):
    from quarry.operators.graph import components_via_keys

    # A path of 300 nodes where node i and i + 1 share key i, numbered so that the smallest
    # id sits in the middle of the path.
    order = list(range(150, 300)) + list(range(0, 150))
    edges = [(order[i], f"k{i}") for i in range(299)] + [(order[i + 1], f"k{i}") for i in range(299)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r[0]: r[1] for r in components_via_keys(df).collect()}
    assert got == {n: 0 for n in range(300)}


def test_components_match_union_find_on_random_graphs(spark):
    import random

    from quarry.operators.graph import components_via_keys

    rng = random.Random(11)
    edges = [(rng.randrange(400), f"k{k}") for k in range(300) for _ in range(rng.randint(1, 3))]
    edges += [(n, "shared") for n in range(0, 400, 7)]  # one key carried by many nodes
    got = {r[0]: r[1] for r in components_via_keys(spark.createDataFrame(edges, "node bigint, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, k in edges:
        find(n)
        if k in first:
            a, b = find(n), find(first[k])
            parent[max(a, b)] = min(a, b)
        else:
            first[k] = n
    assert got == {n: find(n) for n in parent}


def _union_find(data):
    parent = {r[0]: r[0] for r in data}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for cid, f, l, e, s, z in data:
        ks = []
        if e is not None:
            ks.append(("e", e))
        if None not in (f, l, s, z):
            ks.append(("p",) + tuple(v.strip().lower() for v in (f, l, s, z)))
        for k in ks:
            if k in keys:
                a, b = find(cid), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_customer_identity_groups_brute_force_on_tables(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "customers.parquet"))
    data = [tuple(r) for r in df.select("customer_id", "customer_fname", "customer_lname", "customer_email", "customer_street", "customer_zipcode").collect()]
    got = {r[0]: (r[1], r[2]) for r in spark_rows(retail.customer_identity_groups(df))}
    assert got == _union_find(data)


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_customers_daily_approx_within_bound(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    exact = {r[0]: r[1] for r in orders.groupBy("order_date").agg(F.countDistinct("order_customer_id")).collect()}
    got = dict(spark_rows(retail.distinct_customers_daily_approx(orders)))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_order_value_quantiles_rank_bound(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    items = spark.read.parquet(os.path.join(sf001, "order_items.parquet"))
    values = (
        retail.orders_with_totals(orders, items)
        .where("order_date is not null and revenue is not null")
        .select(F.substring("order_date", 1, 7).alias("month"), F.col("revenue").cast("double").alias("v"))
    )
    per_month = {}
    for m, v in values.collect():
        per_month.setdefault(m, []).append(v)
    got = {r[0]: r[1:] for r in spark_rows(retail.order_value_quantiles_approx(orders, items))}
    assert set(got) == set(per_month)
    for m, vs in per_month.items():
        vs.sort()
        n = len(vs)
        assert got[m][0] == n
        for q, p in zip((0.5, 0.9, 0.99), got[m][1:]):
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    from quarry import reports

    for name in ("daily_revenue_complete", "word_count_normalized", "monthly_crime_counts", "customer_lifetime_value"):
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_plan_shapes(spark, sf001):
    from quarry import reports

    assert "LeftAnti" in _plan(reports.inactive_customers(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(reports.top_crime_types_limit(spark, sf001))
    ranked = reports.top_crime_types_ranked(spark, sf001)
    ranked.collect()
    # No single-partition window: the ranking reads the top counts through a subquery.
    assert "Window" not in _plan(ranked) and "Subquery" in _plan(ranked)
    per_location = reports.top_crime_types_per_location(spark, sf001)
    assert "WindowGroupLimit" in _plan(per_location)


def test_month_filter_reaches_the_scan(spark, sf001):
    from quarry import reports

    plan = _plan(reports.daily_revenue_complete(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,COMPLETE)" in plan


def test_frequent_items_with_tight_summaries(spark):
    import random
    from collections import Counter

    from quarry.operators.heavy_hitters import frequent_items

    # Made-up skewed stream: a few heavy items and a long tail, spread over several tasks,
    # with small batches so every task trims its summary many times.
    rng = random.Random(3)
    values = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(20000)] + [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        got = {r["item"]: r["cnt"] for r in frequent_items(df, "v", share=0.02, counters=60).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    assert got == {w: c for w, c in exact.items() if c >= 0.02 * n}
    assert len(got) >= 3


def test_dimension_broadcast_only_within_its_bound(spark):
    from quarry.operators.joins import join_dimension

    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = join_dimension(facts, dim, "k", max_rows=100)
        large = join_dimension(facts, dim, "k", max_rows=10)
        assert "BroadcastHashJoin" in _plan(small) and "SortMergeJoin" in _plan(large)
        assert small.count() == large.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_rank_at_most_matches_a_window_rank_with_heavy_ties(spark):
    from pyspark.sql import Window

    from quarry.operators.ranking import rank_at_most

    # Made-up counts: 500 keys tied at the top, then a staircase with more ties.
    rows = [(f"t{i}", 9) for i in range(500)] + [(f"s{i}", 9 - i // 3) for i in range(3, 30)]
    df = spark.createDataFrame(rows, "key string, cnt bigint")
    for k in (1, 3, 600, 10_000):
        got = spark_rows(rank_at_most(df, "cnt", k))
        window = Window.orderBy(F.col("cnt").desc())
        expected = spark_rows(df.withColumn("rnk", F.rank().over(window)).where(F.col("rnk") <= k))
        assert same_bag(got, expected), k
    assert rank_at_most(df.limit(0), "cnt", 3).count() == 0


def test_a_hot_order_enters_the_product_join_with_one_row_per_product(spark):
    items = spark.range(5000).selectExpr(
        "id AS order_item_id", "1L AS order_item_order_id", "id % 3 AS order_item_product_id",
        "1 AS order_item_quantity", "CAST(1 AS decimal(18,2)) AS order_item_subtotal", "CAST(1 AS decimal(18,2)) AS order_item_price",
    )
    orders = spark.createDataFrame([(1, "2023-01-01", 5, "COMPLETE")], "order_id long, order_date string, order_customer_id long, order_status string")
    rows = retail.matched_items(orders, items).collect()
    assert sorted((r["order_item_product_id"], r["order_item_quantity"]) for r in rows) == [(0, 1667), (1, 1667), (2, 1666)]
