"""Products that customers may want, learned from what all customers bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import reports, sessions
from shoplens.operators.sales import FULFILLED_STATUSES
from shoplens.session import materialize

SEED = 17
#: The factorisation takes ids in this range only.
LOWEST_ID, HIGHEST_ID = -(1 << 31), (1 << 31) - 1


def catalog_items(products: DataFrame) -> DataFrame:
    """product_id and item, the smallest id with the same name; ids without a name are left out.

    The catalog lists some products under several ids, and nobody wants to be offered
    what they have under another id.
    """
    named = products.where("product_name is not null").select("product_id", "product_name").distinct()
    items = named.groupBy("product_name").agg(F.min("product_id").alias("item"))
    return named.join(items, "product_name").select("product_id", "item", "product_name")


def purchases(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """customer, item and orders: how many fulfilled orders of a customer hold the item."""
    orders = shop_orders.where(F.col("order_status").isin(*FULFILLED_STATUSES)
                               & F.col("order_customer_id").isNotNull()).select(
        "order_id", F.col("order_customer_id").alias("customer")).distinct()
    lines = order_items.select(F.col("order_item_order_id").alias("order_id"),
                               F.col("order_item_product_id").alias("product_id")).distinct()
    held = lines.join(orders, "order_id").join(catalog_items(products), "product_id")
    return held.groupBy("customer", "item").agg(F.count_distinct("order_id").alias("orders"))


def _short_ids(bought: DataFrame, column: str) -> DataFrame | None:
    """A table of the ids in ``column`` with a small number for each (short); None if all are small already."""
    low, high = bought.agg(F.min(column), F.max(column)).first()
    if LOWEST_ID <= low and high <= HIGHEST_ID:
        return None
    return materialize(reports.global_row_number(bought.select(column).distinct(), [F.col(column)], "short"))


def unbought(bought: DataFrame, k: int = 10, rank: int = 8, confidence: float = 1.0,
             regularization: float = 1.0, iterations: int = 12) -> DataFrame:
    """The ``k`` items with the best prospects for each customer among those they haven't bought.

    ``bought`` is a table as :func:`purchases` returns it. Tastes
    come from a factorisation of implicit feedback: every purchase says that a customer likes
    an item, the surer the more orders hold it (``confidence``), and every other item counts
    as weak evidence against. It lists candidates for each customer, which are then ranked by
    taste plus the share of all customers who bought them, so that where tastes say little
    popular items lead. Returns customer, rank (from 1), item and score. Customers who have
    nearly everything get fewer than ``k`` items, and a table without purchases gives none.
    """
    bought = materialize(bought)
    if bought.isEmpty():
        return bought.select("customer", F.lit(1).alias("rank"), "item", F.lit(0.0).alias("score"))
    numbers = {c: ids for c in ("customer", "item") if (ids := _short_ids(bought, c)) is not None}
    for column, ids in numbers.items():
        bought = bought.join(ids, column).drop(column).withColumnRenamed("short", column)
    if numbers:
        bought = materialize(bought)
    model = ALS(userCol="customer", itemCol="item", ratingCol="orders", implicitPrefs=True, rank=rank,
                alpha=confidence, regParam=regularization, maxIter=iterations, seed=SEED,
                checkpointInterval=5).fit(bought)
    waiting = bought.groupBy("customer").agg(F.count("*").alias("has"))
    popular = bought.groupBy("item").agg((F.count("*") / waiting.count()).alias("share"))
    catalog = popular.count()
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "item")
    found, asked = None, 10 * k
    # A list of ``asked`` items leaves many new ones for whoever has bought at most half as many.
    # The few who have more, such as a guest account, get longer lists until theirs do.
    while True:
        last = asked >= catalog
        served = waiting if last else waiting.where(F.col("has") <= asked // 2)
        best = model.recommendForUserSubset(served, asked).select("customer", F.explode("recommendations").alias("r"))
        new = best.select("customer", F.col("r.item").alias("item"), F.col("r.rating").alias("taste")).join(
            bought, ["customer", "item"], "left_anti").join(popular, "item")
        new = new.select("customer", "item", (F.col("taste") + F.col("share")).alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = new if found is None else found.union(new)
        if last:
            for column, ids in numbers.items():
                found = found.withColumnRenamed(column, "short").join(ids, "short").drop("short")
            return found.select(F.col("customer").cast("long"), "rank", F.col("item").cast("long"), "score")
        waiting = waiting.where(F.col("has") > asked // 2)
        asked *= 4


def product_recommendations(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                            k: int = 10) -> DataFrame:
    """For every customer with a fulfilled order the ``k`` products to offer next.

    Returns order_customer_id, rank, product_id, product_name and score. Only named products
    that some customer has bought are offered, and none whose name the customer has bought.
    """
    best = unbought(purchases(products, order_items, shop_orders), k)
    names = catalog_items(products).where("product_id = item").select("product_id", "product_name")
    return best.join(names, F.col("item") == F.col("product_id")).select(
        F.col("customer").alias("order_customer_id"), "rank", "product_id", "product_name", "score")


def also_viewed_products(records: DataFrame, products: DataFrame, min_shared: int = 2, k: int = 10) -> DataFrame:
    """For every product name up to ``k`` others that the same visits looked at.

    Counts product pages with a name of the catalog, once for each visit, and leaves out user
    agents with 'bot' in their name, since robots look at everything. ``shared`` is the number of
    visits with both products (``min_shared`` at least) and ``score`` its share of the visits with
    either. Returns product_name, rank (by score, shared, then name), also_viewed, shared and score.

    Names are paired within a visit only, each pair once and only those seen in ``min_shared``
    visits, and pairs are counted before they are shuffled. A visit is cut by half an hour of
    silence, so its length is what one person looks at.
    """
    requests = sessions.assign_sessions(sessions.timed_requests(records, "user_agent"))
    viewed = requests.where(F.col("product_view") & ~F.lower("user_agent").contains("bot")).select(
        F.struct("client", "session_start").alias("visit"), L.percent_decode("product_raw").alias("name"))
    known = products.where("product_name is not null").select(F.col("product_name").alias("name"))
    viewed = materialize(viewed.join(known, "name", "left_semi").distinct())
    visits = materialize(viewed.groupBy("name").agg(F.count("*").alias("visits")).where(F.col("visits") >= min_shared))
    often = viewed.join(visits, "name", "left_semi")
    pairs = often.join(often.withColumnRenamed("name", "other"), "visit").where("name < other").groupBy("name", "other").agg(
        F.count("*").alias("shared")).where(F.col("shared") >= min_shared)
    either = F.col("visits") + F.col("other_visits") - F.col("shared")
    scored = (pairs.join(visits, "name")
              .join(visits.select(F.col("name").alias("other"), F.col("visits").alias("other_visits")), "other")
              .withColumn("score", F.col("shared") / either))
    both_ways = scored.select(F.inline(F.array(
        *(F.struct(F.col(a).alias("product_name"), F.col(b).alias("also_viewed"), "shared", "score")
          for a, b in (("name", "other"), ("other", "name"))))))
    best = Window.partitionBy("product_name").orderBy(F.desc("score"), F.desc("shared"), "also_viewed")
    return both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "product_name", "rank", "also_viewed", "shared", "score")
