"""How customers behave over time, and which of their names look mistyped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import calendar_month, iso_day
from quarry.functions.text import fold_text
from quarry.operators.joins import join_dimension
from quarry.operators.ranking import values_at
from quarry.plans.retail import REPORTED_STATUSES, distinct_orders, order_totals
from quarry.session import checkpoint_dir


def customer_rfm_scores(orders: DataFrame, items: DataFrame, scores: int = 5) -> DataFrame:
    """Scores every buying customer from 1 to ``scores`` on how recently, how often and for how much they bought.

    COMPLETE and CLOSED orders with a valid date count. ``recency_days`` runs from a customer's
    latest order day to the latest of all; ``monetary`` is the revenue of the orders' distinct
    items. A score is 1 plus the number of whole ``scores``-ths of the customers who are strictly
    worse, so equal values get equal scores. The values at which scores step up are found without
    ranking all customers in one task.
    """
    checkpoint_dir(orders.sparkSession)
    counted = distinct_orders(orders.where(F.col("order_status").isin(*REPORTED_STATUSES)))
    counted = counted.select("order_id", "order_customer_id", iso_day(F.col("order_date")).alias("day")).where(F.col("day").isNotNull())
    totals = counted.join(order_totals(items), "order_id", "left")
    buyers = totals.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("frequency"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("monetary")
    )
    latest = counted.agg(F.max("day")).scalar()
    buyers = buyers.select("customer_id", F.datediff(latest, "last").alias("recency_days"), "frequency", "monetary").checkpoint()
    n = buyers.count()
    worse_first = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    named = F.inline(F.array(*[F.struct(F.lit(name).alias("name"), value.cast("decimal(38,2)").alias("value")) for name, value in worse_first.items()]))
    # At least j / scores of all are worse than a value exactly if it exceeds the value at this place.
    steps = sorted({-(-j * n // scores) for j in range(1, scores)} - {0})
    cuts = values_at(buyers.select(named), "name", "value", steps) if n else {}
    score = lambda name, value: sum((F.when(value > F.lit(cuts[name, -(-j * n // scores)]), 1).otherwise(0) for j in range(1, scores) if n), F.lit(1))
    return buyers.select("customer_id", "recency_days", "frequency", F.col("monetary").cast("double").alias("monetary"), *[score(*w).cast("int").alias(w[0]) for w in worse_first.items()])


def repeat_purchase_rate(orders: DataFrame, within: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Per month of first order, the share of customers with another order within 30, 60 and 90 days.

    Orders of any status with a valid date count, copies once. Only a customer's two earliest
    order days matter; a second order on the first day counts as another order.
    """
    days = (
        orders.select("order_id", "order_customer_id", iso_day(F.col("order_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("order_customer_id", "day")
        .agg((F.min("order_id") != F.max("order_id")).alias("several"))
    )
    place = F.row_number().over(Window.partitionBy("order_customer_id").orderBy("day"))
    first_two = days.withColumn("place", place).where(F.col("place") <= 2)
    customers = first_two.groupBy("order_customer_id").agg(
        F.min("day").alias("first"), F.min(F.when((F.col("place") == 2) | F.col("several"), F.col("day"))).alias("second")
    )
    rate = lambda n: F.avg(F.when(F.datediff("second", "first") <= n, 1.0).otherwise(0.0)).alias(f"rate_{n}")
    month = calendar_month(F.col("first").cast("string")).alias("month")
    return customers.groupBy(month).agg(F.count(F.lit(1)).alias("customers"), *[rate(n) for n in within])


def rolling_active_customers(orders: DataFrame, periods: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """For every calendar day, how many customers ordered within the last 7, 30 and 90 days, the day included.

    An order day makes its customer active from that day until the period ends or the next order
    day takes over. So each one adds a customer on one day and removes it on another, and the
    numbers are running sums of these changes over the calendar.
    """
    day = iso_day(F.col("order_date")).alias("day")
    active = orders.select("order_customer_id", day).where(F.col("day").isNotNull()).distinct()
    following = F.lead("day").over(Window.partitionBy("order_customer_id").orderBy("day"))
    spans = active.select("day", following.alias("next"))
    names = [f"active_{n}" for n in periods]
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(name) for name in names])]
    for name, n in zip(names, periods):
        end = F.least(F.date_add("day", n), F.coalesce("next", F.date_add("day", n)))
        changes.append(F.struct(end.alias("day"), *[F.lit(-int(other == name)).alias(other) for other in names]))
    daily = spans.select(F.inline(F.array(*changes))).groupBy("day").agg(*[F.sum(name).alias(name) for name in names])
    reach = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = reach.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each day of the calendar is left here, few enough for one running sum.
    so_far = Window.orderBy("day")
    return calendar.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])


def misspelled_customers(customers: DataFrame) -> DataFrame:
    """Customers whose last name may be a typing error, with the more common name they probably meant.

    Names are compared without outer white space and case. A suggestion is one error away, a
    character added, left out, replaced or swapped with its neighbour, and borne by more
    customers; of several the most common is given, ties going to the first by code point.

    Each name is indexed under every way to leave out one character. Names that leave the same
    thing at the same place differ in one character; a name that equals what another one leaves
    misses one. Only the most common name of each entry is compared with the others, so names are
    never paired with all that resemble them.
    """
    folded = customers.select("customer_id", fold_text(F.col("customer_lname")).alias("lname")).where(F.col("lname") != "")
    names = folded.groupBy("lname").agg(F.count(F.lit(1)).alias("lname_count"))
    # Least is best: the greatest count, then the first name.
    ranked = names.select("lname", F.struct((-F.col("lname_count")).alias("less"), "lname").alias("name"))
    place = F.explode(F.sequence(F.lit(1), F.length("lname")))
    upto, behind = lambda n: F.expr(f"substring(lname, 1, at + ({n}))"), lambda n: F.expr(f"substring(lname, at + ({n}))")
    left_out = ranked.select("lname", "name", place.alias("at")).select("name", "at", F.concat(upto(-1), behind(1)).alias("rest"))
    swaps = ranked.where(F.length("lname") > 1).select("lname", "name", F.explode(F.sequence(F.lit(1), F.length("lname") - 1)).alias("at"))
    swapped = swaps.select("name", F.concat(upto(-1), F.expr("substring(lname, at + 1, 1)"), F.expr("substring(lname, at, 1)"), behind(2)).alias("lname"))
    best = F.min("name").alias("better")
    whole = ranked.select(F.col("lname").alias("rest"), F.col("name").alias("full"))
    found = [
        left_out.join(left_out.groupBy("at", "rest").agg(best), ["at", "rest"]).select("name", "better"),
        left_out.join(whole, "rest").select("name", F.col("full").alias("better")),
        whole.join(left_out.groupBy("rest").agg(best), "rest").select(F.col("full").alias("name"), "better"),
        swapped.join(ranked.select("lname", F.col("name").alias("better")), "lname").select("name", "better"),
    ]
    better = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).where(F.col("better.less") < F.col("name.less"))
    suggested = better.groupBy("name").agg(F.min("better").alias("better"))
    count = lambda name: (-F.col(f"{name}.less")).cast("bigint")
    columns = [F.col("name.lname").alias("lname"), count("name").alias("lname_count"), F.col("better.lname").alias("suggestion"), count("better").alias("suggestion_count")]
    return join_dimension(folded, suggested.select(*columns), "lname").select("customer_id", "lname", "lname_count", "suggestion", "suggestion_count")
