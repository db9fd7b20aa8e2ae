"""What is bought together: pairs of products in one order, and recommendations from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_dimension
from quarry.plans.retail import REPORTED_STATUSES
from quarry.session import checkpoint_dir

# Products of a basket that one task pairs with each other; larger baskets are dealt out in parts.
PAIRED_AT_ONCE = 500
# Products up to which every task holds the whole table of pairs, 32 MB at most.
MATRIX_PRODUCTS = 2_000


def order_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_id, order_customer_id, products`` of every COMPLETE or CLOSED order with items.

    ``products`` is the sorted set of the order's products. Sets are built map-side first, so an
    order with a large share of all items costs one row per task.
    """
    counted = orders.where(F.col("order_status").isin(*REPORTED_STATUSES)).dropDuplicates(["order_id"])
    sets = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.collect_set("order_item_product_id").alias("products"))
    return counted.join(sets, "order_id").select("order_id", "order_customer_id", F.sort_array("products").alias("products")).where(F.size("products") > 0)


def pair_counts(baskets: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """How many of the sorted sets ``products`` hold both of two products: ``a, b, both`` with ``a < b``.

    A set of more than ``at_once`` products is cut into parts; every two parts form a row of their
    own, and these rows are dealt out over all tasks.
    """
    part = lambda number: F.slice("products", F.col(number) * at_once + 1, F.lit(at_once))
    last = F.call_function("div", F.size("products") - 1, F.lit(at_once)).cast("int")
    large = baskets.where(F.size("products") > at_once).select("products", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    parts = large.select("products", "i", F.explode(F.sequence("i", "last")).alias("j")).select(part("i").alias("left"), part("j").alias("right"))
    small = baskets.where(F.size("products").between(2, at_once)).select(F.col("products").alias("left"), F.col("products").alias("right"))
    rows = small.unionByName(parts.repartition(F.xxhash64("left", "right")))
    pairs = rows.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they meet.

    Only COMPLETE and CLOSED orders count. ``lift`` is the number of orders with both, times that
    of all orders with items, divided by the numbers of orders with each; above 1 the two attract
    each other.
    """
    checkpoint_dir(orders.sparkSession)
    baskets = order_baskets(orders, items).select("products").checkpoint()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found = pair_counts(baskets)
    for side in "ab":
        found = join_dimension(found, held.select(F.col("product").alias(side), F.col("n").alias(f"orders_{side}")), side)
    lift = F.col("both").cast("double") * baskets.count() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    columns = [F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("both").alias("orders_both")]
    return found.select(*columns, "orders_a", "orders_b", lift.alias("lift"))


def _best_by_matrix(bought: DataFrame, together: DataFrame, products: list[int], k: int) -> DataFrame:
    """The best products per customer, each task holding all pair counts as a matrix."""
    ids = np.array(sorted(products), np.int64)
    pairs, counts = together.toArrow(), np.zeros((len(ids), len(ids)), np.int64)
    a, b = (np.searchsorted(ids, pairs[side].to_numpy()) for side in "ab")
    counts[a, b] = counts[b, a] = pairs["both"].to_numpy()
    context = bought.sparkSession.sparkContext
    shared, cores = context.broadcast((ids, counts)), context.defaultParallelism
    if bought.rdd.getNumPartitions() < cores:
        # The rows are few bytes but much work, so they go to all cores.
        bought = bought.repartition(cores)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = shared.value
        for batch in batches:
            customers, chosen, scores, ranks = [], [], [], []
            lists = batch.column("products")
            owned = np.searchsorted(ids, lists.flatten().to_numpy())
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            for row in range(len(batch)):
                mine = owned[bounds[row] : bounds[row + 1]]
                score = counts[mine].sum(axis=0)
                score[mine] = 0
                # Score and product in one number, so that equal scores are ordered by the smaller id.
                order = score * len(ids) + np.arange(len(ids))[::-1]
                top = np.argpartition(-order, k)[:k] if len(ids) > k else np.arange(len(ids))
                top = top[np.argsort(-order[top])]
                top = top[score[top] > 0]
                customers.append(np.full(len(top), row))
                chosen.append(ids[top])
                scores.append(score[top])
                ranks.append(np.arange(1, len(top) + 1, dtype=np.int32))
            if customers:
                who = batch.column("customer_id").take(pa.array(np.concatenate(customers)))
                yield pa.RecordBatch.from_arrays([who, *[pa.array(np.concatenate(c)) for c in (chosen, scores, ranks)]], ["customer_id", "product_id", "score", "rnk"])

    return bought.mapInArrow(best, "customer_id bigint, product_id bigint, score bigint, rnk int")


def _best_by_joins(bought: DataFrame, together: DataFrame, k: int) -> DataFrame:
    """The best products per customer for catalogues of any size: pair counts joined to purchases and summed."""
    both_ways = together.unionByName(together.select(F.col("b").alias("a"), F.col("a").alias("b"), "both"))
    purchases = bought.select("customer_id", F.explode("products").alias("a"))
    scores = purchases.join(both_ways, "a").groupBy("customer_id", F.col("b").alias("product_id")).agg(F.sum("both").alias("score"))
    new = scores.join(purchases.withColumnRenamed("a", "product_id"), ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return new.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10, matrix_products: int = MATRIX_PRODUCTS) -> DataFrame:
    """For every customer, the ``k`` products not bought yet that go best with the bought ones.

    Purchases are items of COMPLETE and CLOSED orders whose product is in ``products``. A product's
    score for a customer is the number of customers who bought it together with one of the
    customer's products, summed over these; ties go to the smaller id. Up to ``matrix_products``
    sold products, all pair counts are sent to every task; beyond that they are joined.
    """
    checkpoint_dir(orders.sparkSession)
    known = join_dimension(items, products.select(F.col("product_id").alias("order_item_product_id")), "order_item_product_id", "left_semi")
    bought = (
        order_baskets(orders, known)
        .select(F.col("order_customer_id").alias("customer_id"), F.explode("products").alias("product"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product")).alias("products"))
        .checkpoint()
    )
    together = pair_counts(bought).checkpoint()
    sold = bought.select(F.explode("products").alias("product")).distinct().limit(matrix_products + 1).collect()
    if len(sold) <= matrix_products:
        return _best_by_matrix(bought, together, [row["product"] for row in sold], k)
    return _best_by_joins(bought, together, k)
