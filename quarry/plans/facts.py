"""The sales fact table: one typed row for each order item, bad items set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import iso_day
from quarry.operators.joins import join_dimension
from quarry.plans.retail import distinct_items, distinct_orders


def judged_items(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every distinct item with its order's and product's columns, and ``reason`` why it is bad, null if it is good.

    Reasons, the first that applies: ``order`` (no such order), ``product`` (no such product),
    ``date`` (the order has no valid date). Products meet the items before the shuffle, as a
    broadcast where they are few enough.
    """
    departments = categories.select(F.col("category_id").alias("product_category_id"), F.col("category_department_id").alias("department_id"))
    catalogue = join_dimension(products.select("product_id", "product_category_id"), departments, "product_category_id", "left")
    catalogue = catalogue.select(F.col("product_id").alias("order_item_product_id"), F.col("product_category_id").alias("category_id"), "department_id", F.lit(True).alias("known"))
    placed = distinct_orders(orders).select("order_id", iso_day(F.col("order_date")).alias("order_day"), "order_status", F.col("order_customer_id").alias("customer_id"), F.lit(True).alias("placed"))
    sold = join_dimension(distinct_items(items), catalogue, "order_item_product_id", "left").withColumnRenamed("order_item_order_id", "order_id")
    reason = (
        F.when(F.col("placed").isNull(), "order").when(F.col("known").isNull(), "product").when(F.col("order_day").isNull(), "date")
    )
    return sold.join(placed, "order_id", "left").select(
        "order_item_id",
        "order_id",
        "order_day",
        "order_status",
        "customer_id",
        F.col("order_item_product_id").alias("product_id"),
        "category_id",
        "department_id",
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("revenue"),
        reason.alias("reason"),
    )
