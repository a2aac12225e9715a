"""What customers come back for: repeat purchases and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sales import FULFILLED_STATUSES

#: Date that the shop's export writes where an order has none.
NO_DATE = "1970-01-01"


def dated_orders(shop_orders: DataFrame) -> DataFrame:
    """Fulfilled orders with a customer and a real date: order_id, order_customer_id, order_date."""
    return shop_orders.where(
        F.col("order_status").isin(*FULFILLED_STATUSES) & F.col("order_customer_id").isNotNull()
        & (F.col("order_date") != F.lit(NO_DATE).cast("date"))).select(
        "order_id", "order_customer_id", "order_date")


def repeat_purchase_products(products: DataFrame, order_items: DataFrame,
                             shop_orders: DataFrame) -> DataFrame:
    """Purchases of a product that the customer had bought on an earlier date.

    Returns order_customer_id, product_name, order_date, previous_date (the latest
    earlier one) and gap_days. A customer buys a name once a day at most, so the
    guest account's rows for a popular product are no more than there are days.
    """
    bought = (order_items.select(F.col("order_item_order_id").alias("order_id"),
                                 F.col("order_item_product_id").alias("product_id"))
              .join(dated_orders(shop_orders), "order_id").drop("order_id").distinct())
    names = products.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    purchases = bought.join(names, "product_id").drop("product_id").distinct()
    earlier = F.lag("order_date").over(
        Window.partitionBy("order_customer_id", "product_name").orderBy("order_date"))
    return purchases.withColumn("previous_date", earlier).where("previous_date is not null").select(
        "order_customer_id", "product_name", "order_date", "previous_date",
        F.datediff("order_date", "previous_date").alias("gap_days"))


def customer_retention_cohorts(shop_orders: DataFrame) -> DataFrame:
    """How many customers of each first month order again in later months.

    Returns cohort_month (of a customer's first order), months_after, customers with
    an order in that month and retention, their share of the cohort.
    """
    months = dated_orders(shop_orders).select(
        "order_customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("order_customer_id"))
    after = F.months_between("month", "cohort_month").cast("int")
    counts = months.withColumn("cohort_month", first).groupBy(
        "cohort_month", after.alias("months_after")).agg(F.count("*").alias("customers"))
    # One row for each pair of months is left here.
    whole = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers") / whole)


def time_to_next_order(shop_orders: DataFrame) -> DataFrame:
    """How long customers take to order again, counting those who haven't done so yet.

    A wait begins on each date on which a customer orders and ends on the next one, or is
    unfinished and breaks off at the latest order date of all. Returns for each length in days
    that occurs: waiting (waits of at least this length), ordered (those that ended then),
    unfinished (those that broke off then) and not_yet, the Kaplan-Meier estimate of the
    share of customers still without a new order after this many days.
    """
    dates = dated_orders(shop_orders).select("order_customer_id", "order_date").distinct()
    last = dates.agg(F.max("order_date").alias("last"))
    following = F.lead("order_date").over(Window.partitionBy("order_customer_id").orderBy("order_date"))
    waits = dates.withColumn("next", following).crossJoin(F.broadcast(last)).select(
        F.datediff(F.coalesce("next", "last"), "order_date").alias("days"), F.col("next").isNotNull().alias("again"))
    lengths = waits.groupBy("days").agg(F.count_if("again").alias("ordered"), F.count_if(~F.col("again")).alias("unfinished"))
    # One row for each number of days is left here.
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    lengths = lengths.withColumn("waiting", F.sum(F.col("ordered") + F.col("unfinished")).over(longer))
    return lengths.select("days", "waiting", "ordered", "unfinished",
                          F.product(1 - F.col("ordered") / F.col("waiting")).over(shorter).alias("not_yet"))
