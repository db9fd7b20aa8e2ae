"""Retail analyses over orders, order items, products, categories and customers.

Inputs are DataFrames with the column names of the shop's tables:

- orders: ``order_id, order_date, order_customer_id, order_status``
- items: ``order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
  order_item_subtotal, order_item_price``
- products: ``product_id, product_category_id, product_name, ...``
- categories: ``category_id, category_department_id, category_name``
- customers: ``customer_id, customer_fname, customer_lname, customer_email, customer_street,
  customer_city, customer_state, customer_zipcode``

Money is summed as an exact decimal and turned into a double only at the end, so totals do
not depend on the order in which tasks add them up.

Shape of the plans: copies are dropped and sums are taken with aggregations combined
map-side, so a hot order, customer, status or group of copies reaches each shuffle as one
row per task. Items are reduced to one row per order before they meet the orders, so that
join is one-to-one and reuses the partitioning by order id. Products and categories are
joined as checked broadcasts after aggregation, when only a few rows per product are left.
Distinct counts over hot groups go through two balanced aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import calendar_month
from quarry.functions.text import fold_text
from quarry.operators.counting import distinct_count_by_group
from quarry.operators.graph import components_via_keys
from quarry.operators.joins import join_dimension, without_match
from quarry.operators.ranking import rank_at_most

# Order statuses whose revenue the sales reports count.
REPORTED_STATUSES = ("COMPLETE", "CLOSED")


def _as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _with_status(orders: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    if statuses is None:
        return orders
    return orders.where(F.col("order_status").isin(list(statuses)))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (rows sharing an id are copies).

    Copies are dropped map-side before the shuffle, so even a row repeated a billion times
    reaches the shuffle at most once per task; the result is hash-partitioned by order id,
    which a following join on order id reuses.
    """
    return orders.dropDuplicates(["order_id"])


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per item id (rows sharing an id are copies), copies dropped map-side."""
    return items.dropDuplicates(["order_item_id"])


def order_totals(items: DataFrame, distinct: bool = True) -> DataFrame:
    """Per order id: ``revenue`` (exact sum of subtotals, null if all are null), ``items``, ``units``.

    With ``distinct`` each item row counts once; otherwise every copy counts. The sums are
    combined map-side, so an order holding a large share of all items still reaches the
    shuffle as one row per task, and the result is one row per order.
    """
    src = distinct_items(items) if distinct else items
    return src.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum("order_item_subtotal").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.sum("order_item_quantity").alias("units"),
    )


def orders_with_totals(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] | None = REPORTED_STATUSES
) -> DataFrame:
    """Distinct orders of the given statuses that have items, with their totals.

    Both sides hold one row per order id and share the hash partitioning on it, so the join
    is one-to-one and needs no further shuffle.
    """
    return distinct_orders(_with_status(orders, statuses)).join(order_totals(items), "order_id")


def matched_items(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] | None = REPORTED_STATUSES
) -> DataFrame:
    """What each distinct order of the given statuses holds of each product, with the order's columns.

    Distinct items are summed per order and product before they meet the orders, so an order
    holding a large share of all items has at most one row per product in the join.
    """
    its = (
        distinct_items(items)
        .groupBy(F.col("order_item_order_id").alias("order_id"), "order_item_product_id")
        .agg(F.sum("order_item_subtotal").alias("order_item_subtotal"), F.sum("order_item_quantity").alias("order_item_quantity"))
    )
    return distinct_orders(_with_status(orders, statuses)).join(its, "order_id")


# ---------------------------------------------------------------------------------------
# Revenue reports
# ---------------------------------------------------------------------------------------


def daily_revenue(orders: DataFrame, items: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Revenue per raw order date, ascending: ``order_date, total_rev``.

    Every order row is matched with every item of its order id, so a repeated order row
    counts its items again; ``statuses`` limits the orders (``None`` keeps all of them).
    Both sides are reduced before they meet: items to one total per order, order rows to
    one row per order with the number of copies, which multiplies the total. Rows sharing
    an order id are copies, so the date of any of them is the order's date; a group of
    copies is collapsed map-side and the join reuses the partitioning by order id.
    """
    per_order = order_totals(items, distinct=False)
    copies = (
        _with_status(orders, statuses)
        .groupBy("order_id")
        .agg(F.first("order_date").alias("order_date"), F.count(F.lit(1)).alias("copies"))
    )
    return (
        copies.join(per_order, "order_id")
        .groupBy("order_date")
        .agg(_as_double(F.sum(F.col("revenue") * F.col("copies"))).alias("total_rev"))
        .orderBy("order_date")
    )


def daily_revenue_complete(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order date over orders whose status is exactly COMPLETE."""
    return daily_revenue(orders, items, ["COMPLETE"])


def daily_revenue_all(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order date over orders of every status."""
    return daily_revenue(orders, items, None)


# Spark SQL form of the all-status daily revenue, for jobs that register named views.
DAILY_REVENUE_ALL_VIEWS_SQL = """
WITH totals AS (
  SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS revenue FROM order_items GROUP BY order_item_order_id
)
SELECT order_date, CAST(sum(revenue) AS DOUBLE) AS total_rev
FROM orders JOIN totals USING (order_id)
GROUP BY order_date
ORDER BY order_date
"""


def daily_product_revenue(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    statuses: Sequence[str] = REPORTED_STATUSES,
) -> DataFrame:
    """Revenue per order date and product name, rounded half up to cents after summing.

    Products sharing a name merge. Ordered by date ascending, then revenue descending.
    """
    per_product = (
        _with_status(orders, statuses)
        .join(items.withColumnRenamed("order_item_order_id", "order_id"), "order_id")
        .groupBy("order_date", F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum("order_item_subtotal").alias("rev"))
    )
    names = products.select("product_id", "product_name")
    return (
        join_dimension(per_product, names, "product_id")
        .groupBy("order_date", "product_name")
        .agg(_as_double(F.round(F.sum("rev"), 2)).alias("daily_rev"))
        .orderBy(F.col("order_date").asc(), F.col("daily_rev").desc(), F.col("product_name").asc())
    )


def daily_revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct item count per raw (order_date, order_status)."""
    return (
        orders_with_totals(orders, items, None)
        .groupBy("order_date", "order_status")
        .agg(_as_double(F.sum("revenue")).alias("revenue"), F.sum("items").alias("items"))
    )


def product_revenue_by_id(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product id over COMPLETE or CLOSED orders."""
    per_product = (
        matched_items(orders, items)
        .groupBy(F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum("order_item_subtotal").alias("rev"), F.sum("order_item_quantity").alias("units"))
    )
    return join_dimension(per_product, products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", _as_double("rev").alias("revenue"), F.col("units").cast("bigint").alias("units")
    )


def top_n_products_daily(orders: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Per order date, the products whose revenue ranks ``n`` or better, ties kept."""
    per_day = (
        matched_items(orders, items)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date", F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum("order_item_subtotal").alias("rev"))
        .where(F.col("rev").isNotNull())
    )
    return rank_at_most(per_day, "rev", n, ["order_date"]).select(
        "order_date", "product_id", _as_double("rev").alias("revenue"), "rnk"
    )


def _product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    # Category ids are unique, so the map has at most one row per product and the single
    # size check made when it is joined to the facts bounds it.
    return products.select("product_id", F.col("product_category_id").alias("category_id")).join(
        categories, "category_id"
    )


def category_revenue_monthly(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue per calendar month (``YYYY-MM``) and category over COMPLETE or CLOSED orders."""
    per_product = (
        matched_items(orders, items)
        .where(F.col("order_date").isNotNull())
        .groupBy(calendar_month(F.col("order_date")).alias("month"), F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum("order_item_subtotal").alias("rev"))
    )
    return (
        join_dimension(per_product, _product_categories(products, categories), "product_id")
        .groupBy("month", "category_id", "category_name")
        .agg(_as_double(F.sum("rev")).alias("revenue"))
    )


def department_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue and distinct contributing orders per department over COMPLETE or CLOSED orders.

    Items are tagged with their department by a broadcast join, summed per order and
    department, and only then joined with the orders.
    """
    depts = _product_categories(products, categories).select(
        F.col("product_id").alias("order_item_product_id"), F.col("category_department_id").alias("department_id")
    )
    per_order_dept = (
        join_dimension(distinct_items(items), depts, "order_item_product_id")
        .groupBy(F.col("order_item_order_id").alias("order_id"), "department_id")
        .agg(F.sum("order_item_subtotal").alias("rev"))
    )
    return (
        distinct_orders(_with_status(orders, REPORTED_STATUSES))
        .select("order_id")
        .join(per_order_dept, "order_id")
        .groupBy("department_id")
        .agg(_as_double(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and orders with items per calendar month over COMPLETE or CLOSED orders."""
    return (
        orders_with_totals(orders, items)
        .where(F.col("order_date").isNotNull())
        .groupBy(calendar_month(F.col("order_date")).alias("month"))
        .agg(_as_double(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def revenue_by_customer_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and customers with counted items per customer state.

    Revenue is first summed per customer, so a customer who places a large share of all
    orders is one row by the time customers are joined.
    """
    per_customer = (
        orders_with_totals(orders, items)
        .groupBy(F.col("order_customer_id").alias("customer_id"))
        .agg(F.sum("revenue").alias("rev"))
    )
    return (
        per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(_as_double(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).alias("customers"))
    )


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders placed (any status) and revenue of COMPLETE or CLOSED orders.

    Distinct orders meet their item totals in one left join on the shared order-id
    partitioning, and one aggregation per customer yields both figures. Items are shuffled
    twice: by item id to drop copies, then, summed, by order id.
    """
    per_order = distinct_orders(orders).join(order_totals(items), "order_id", "left")
    reported = F.col("order_status").isin(list(REPORTED_STATUSES))
    per_customer = per_order.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(reported, F.col("revenue"))).alias("rev")
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        _as_double(F.coalesce(F.col("rev"), F.lit(0))).alias("revenue"),
    )


def order_value_quantiles_approx(orders: DataFrame, items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    Orders are distinct COMPLETE or CLOSED orders with a date and at least one non-null
    subtotal. Each percentile is a value of the month whose rank is within
    ``1 / accuracy`` of the requested one, computed with mergeable per-task summaries.
    """
    values = (
        orders_with_totals(orders, items)
        .where(F.col("order_date").isNotNull() & F.col("revenue").isNotNull())
        .select(calendar_month(F.col("order_date")).alias("month"), _as_double("revenue").alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("month", "orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def monthly_new_customers(orders: DataFrame) -> DataFrame:
    """Customers whose first order falls in each calendar month: ``month, new_customers``.

    A customer's first order is its smallest non-null order date over orders of any status
    (dates compare as text, which orders ``YYYY-MM-DD`` dates by time). The minimum per
    customer is combined map-side, so a customer placing a large share of all orders costs
    one row per task.
    """
    first = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_customer_id")
        .agg(F.min("order_date").alias("first_date"))
    )
    return first.groupBy(calendar_month(F.col("first_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


# ---------------------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------------------


def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who never placed an order, by last then first name (binary order)."""
    return (
        without_match(customers, "customer_id", orders, "order_customer_id")
        .select("customer_lname", "customer_fname")
        .orderBy("customer_lname", "customer_fname")
    )


def inactive_customers_since(customers: DataFrame, orders: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Customers with no order dated on or after ``cutoff`` (string comparison)."""
    recent = orders.where(F.col("order_date") >= F.lit(cutoff))
    return without_match(customers, "customer_id", recent, "order_customer_id").select(
        "customer_id", "customer_lname", "customer_fname"
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Groups of customer ids sharing first name, last name and email, compared loosely."""
    keyed = customers.where(F.col("customer_email").isNotNull()).select(
        fold_text(F.col("customer_fname")).alias("fname"),
        fold_text(F.col("customer_lname")).alias("lname"),
        fold_text(F.col("customer_email")).alias("email"),
        "customer_id",
    )
    # Customer ids are unique, so counting rows counts ids, combined map-side even for a
    # name and email shared by a large share of the customers.
    return (
        keyed.groupBy("fname", "lname", "email")
        .agg(F.count("customer_id").alias("ids"), F.min("customer_id").alias("first_id"))
        .where(F.col("ids") >= 2)
    )


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customers linked transitively through a shared email or a shared postal identity.

    Postal identity is the trimmed lower-cased first name, last name, street and zip code,
    all present. Returns ``customer_id, group_id`` (smallest id of the group) and
    ``group_size``; a customer linked to nobody is a group of one.
    """
    postal = ("customer_fname", "customer_lname", "customer_street", "customer_zipcode")
    postal_parts = [fold_text(F.col(c)) for c in postal]
    postal_ok = F.lit(True)
    for c in postal:
        postal_ok = postal_ok & F.col(c).isNotNull()
    email_key = F.when(F.col("customer_email").isNotNull(), F.concat(F.lit("e\u0001"), F.col("customer_email")))
    postal_key = F.when(postal_ok, F.concat(F.lit("p\u0001"), F.concat_ws("\u0001", *postal_parts)))
    edges = customers.select(
        F.col("customer_id").alias("node"), F.explode(F.array(email_key, postal_key)).alias("key")
    ).where(F.col("key").isNotNull())
    comps = components_via_keys(edges)
    labelled = customers.select("customer_id").join(
        comps.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select("customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labelled.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def distinct_customers_daily_approx(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per raw order date.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each task builds a sketch per date and
    the sketches are merged after the shuffle, so memory per date is bounded. Small days are
    counted exactly (the sketch keeps individual hashes until it fills up) and large ones
    with a relative standard error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at 14).
    """
    sketch = F.hll_sketch_agg("order_customer_id", lg_config_k)
    return orders.groupBy("order_date").agg(_as_double(F.hll_sketch_estimate(sketch)).alias("approx_customers"))


# ---------------------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------------------


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per distinct order row, all four columns compared (null equals null)."""
    return orders.select("order_id", "order_date", "order_customer_id", "order_status").distinct()


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids carried by two or more rows, with the number of rows."""
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows (repeats included) whose order id matches no order."""
    return without_match(items, "order_item_order_id", orders, "order_id", reduce_right=False).select(*items.columns)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders that have no item at all."""
    return without_match(distinct_orders(orders), "order_id", items, "order_item_order_id").select(
        "order_id", "order_date", "order_customer_id", "order_status"
    )


def unknown_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items whose product id matches no product.

    The existence check runs first, against the broadcast product ids, so only the few
    unmatched rows reach the de-duplicating shuffle.
    """
    ids = products.select(F.col("product_id").alias("order_item_product_id")).where(
        F.col("order_item_product_id").isNotNull()
    )
    return (
        join_dimension(items, ids, "order_item_product_id", "left_anti")
        .select("order_item_id", "order_item_order_id", "order_item_product_id")
        .dropDuplicates(["order_item_id"])
    )


def subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Distinct items whose subtotal is missing or differs from quantity times unit price."""
    expected = (F.col("order_item_quantity") * F.col("order_item_price")).cast("decimal(38,2)")
    return (
        items.select("order_item_id", "order_item_subtotal", expected.alias("expected"))
        .where(F.col("order_item_subtotal").isNull() | (F.col("order_item_subtotal") != F.col("expected")))
        .dropDuplicates(["order_item_id"])
        .select(
            "order_item_id",
            "order_item_subtotal",
            "expected",
            (F.col("order_item_subtotal") - F.col("expected")).cast("decimal(38,2)").alias("difference"),
        )
    )


def daily_order_counts_by_status(orders: DataFrame) -> DataFrame:
    """Distinct orders per raw (order_date, order_status)."""
    return distinct_count_by_group(orders, ["order_date", "order_status"], "order_id", "orders")


def order_status_totals(orders: DataFrame) -> DataFrame:
    """Rows and distinct orders per raw status value."""
    return distinct_count_by_group(orders, ["order_status"], "order_id", "orders", rows_name="row_count").select(
        "order_status", "row_count", "orders"
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Product names carried by two or more product ids, with the count after case folding."""
    folded = products.groupBy(fold_text(F.col("product_name")).alias("folded")).agg(
        F.count("product_id").alias("ids_folded")
    )
    shared = (
        products.groupBy("product_name")
        .agg(F.count("product_id").alias("ids"), F.min("product_id").alias("first_id"))
        .where(F.col("ids") >= 2)
    )
    return shared.join(folded, fold_text(F.col("product_name")) == F.col("folded"), "left").select(
        "product_name", "ids", "first_id", F.coalesce(F.col("ids_folded"), F.lit(0)).alias("ids_folded")
    )

