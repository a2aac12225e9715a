"""What often occurs together: sets of products in orders, sequences of pages in visits."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import sales, sessions
from shoplens.session import materialize


def _least(count: int, at_least: int, one_in: int) -> int:
    """The smallest number that is ``at_least`` and no less than one in ``one_in`` of ``count``."""
    return max(at_least, -(-count // one_in))


def frequent_baskets(shop_orders: DataFrame, order_items: DataFrame, min_orders: int = 2,
                     one_in: int = 1000) -> DataFrame:
    """Sets of products that often are in one fulfilled order.

    A set of two or more product ids counts if at least ``min_orders`` orders and one order in
    ``one_in`` hold all of it. Returns products (ids in numeric order, joined by ','), size,
    orders and lift: how many times more often the set occurs than if its products were
    bought independently of each other.

    Sets grow along a tree of common prefixes (FP-growth), so no sets are tried that no
    order holds. Work is split by product, each with the part of the orders that it ends.
    """
    baskets = materialize(sales.fulfilled_baskets(shop_orders, order_items).groupBy("order_id").agg(
        F.collect_list("product_id").alias("items")).select("items"))
    count = baskets.count()
    if not count:
        return baskets.select(F.lit("").alias("products"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("orders"),
                              F.lit(0.0).alias("lift"))
    # Half an order below the number wanted, since a share is what can be given.
    share = (_least(count, min_orders, one_in) - 0.5) / count
    sets = materialize(FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("orders")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("orders").alias("alone"))
    several = sets.where(F.size("items") > 1)
    chance = F.aggregate(F.array_sort(F.collect_list("alone")), F.lit(1.0), lambda p, n: p * (n / count))
    return (several.select("items", "orders", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "orders").agg(chance.alias("chance"))
            .select(F.array_join("items", ",").alias("products"), F.size("items").alias("size"), "orders",
                    (F.col("orders") / count / F.col("chance")).alias("lift")))


def visit_sequences(records: DataFrame, min_visits: int = 3, one_in: int = 100) -> DataFrame:
    """Sequences of pages that many visits request in this order, with anything in between.

    A sequence of two or more paths counts if at least ``min_visits`` visits and one visit in
    ``one_in`` follow it: each path at a later instant than the one before. Returns sequence
    (paths joined by line feeds), length, visits and share of all visits.

    Every sequence is a shorter one and one more path, so only frequent sequences are made
    longer. What is kept of a visit for each of its sequences is the instant at which it
    has first been through it: the next path can come at any time after.
    """
    # Visits are cut in several steps, which read the requests again: they are parsed once.
    requests = materialize(sessions.timed_requests(records).select("client", "event_time", "path").distinct())
    seen = sessions.assign_sessions(requests)
    seen = seen.select(F.struct("client", "session_start").alias("visit"), "path",
                       F.unix_seconds("event_time").cast("int").alias("at"))
    seen = materialize(seen)
    count = seen.select("visit").distinct().count()
    enough = _least(count, min_visits, one_in)

    # Numbers stand for the frequent paths and visits from here on.
    paths = seen.select("visit", "path").distinct().groupBy("path").agg(F.count("*").alias("visits")).where(
        F.col("visits") >= enough)
    paths = materialize(paths.select("path", F.xxhash64("path").alias("page")))
    times = materialize(
        seen.join(paths, "path").groupBy(F.xxhash64("visit.client", "visit.session_start").alias("visit"), "page")
        .agg(F.array_sort(F.collect_list("at")).alias("times")))
    found = None
    state = times.select("visit", F.array("page").alias("pages"), F.col("times")[0].alias("at"))
    while True:
        later = F.array_min(F.filter("times", lambda t: t > F.col("at")))
        longer = state.join(times, "visit").withColumn("next", later).where("next is not null").select(
            "visit", F.concat("pages", F.array("page")).alias("pages"), F.col("next").alias("at"))
        longer = materialize(longer)
        frequent = materialize(longer.groupBy("pages").agg(F.count("*").alias("visits")).where(F.col("visits") >= enough))
        if frequent.isEmpty():
            break
        found = frequent if found is None else found.union(frequent)
        state = longer.join(frequent.select("pages"), "pages", "left_semi")
    if found is None:
        found = times.select(F.array("page").alias("pages"), F.lit(0).cast("long").alias("visits")).limit(0)
    placed = found.select("pages", "visits", F.posexplode("pages").alias("place", "page")).join(paths, "page")
    named = placed.groupBy("pages", "visits").agg(F.array_sort(F.collect_list(F.struct("place", "path"))).alias("steps"))
    return named.select(F.array_join("steps.path", "\n").alias("sequence"), F.size("steps").alias("length"), "visits",
                        (F.col("visits") / count).alias("share"))
