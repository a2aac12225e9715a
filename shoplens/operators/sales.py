"""Sales jobs over the retail tables: fulfilled units, revenue and rollups.

Join results keep bag semantics: a repeated order row or product row
multiplies the order lines it matches, exactly as an inner join of the raw
tables would. Instead of joining raw rows, each job counts the copies of an
order or product (``order_rows``, ``copies``) and multiplies by them after
pre-aggregating the order lines. The only join between two large inputs is
order lines with orders on the order id; order lines are summed per product
id before the product table joins in, so a best-selling product is one
pre-aggregated row per task rather than a skewed join key. Small sides
(products, categories) become broadcast joins through AQE's runtime size
check, never through a forced hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FULFILLED_STATUSES = ("COMPLETE", "CLOSED")


def fulfilled_orders(shop_orders: DataFrame, statuses=FULFILLED_STATUSES) -> DataFrame:
    """Fulfilled order ids with their row multiplicity: order_id, order_rows.

    Status must match exactly (case and spaces matter; null never matches).
    """
    return (shop_orders.where(F.col("order_status").isin(*statuses))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows")))


def product_copies(products: DataFrame) -> DataFrame:
    """One row per product id: product_id, product_name, copies.

    Rows equal in product_id are identical copies, so grouping by the id
    together with the columns used gives one row per id; keeping the text
    columns as grouping keys (rather than aggregating them) lets Spark use a
    hash aggregate. ``copies`` is how often the row occurs.
    """
    return products.groupBy("product_id", "product_name", "product_category_id").agg(
        F.count(F.lit(1)).alias("copies"))


def fulfilled_sales_by_product_id(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Fulfilled order lines summed per product id.

    Columns: product_id, lines (joined pairs), units (sum of quantity, null
    if all null), revenue (sum of subtotal as double, null if all null).
    """
    orders = fulfilled_orders(shop_orders)
    items = order_items.select("order_item_order_id", "order_item_product_id",
                               "order_item_quantity", "order_item_subtotal")
    joined = items.join(orders, items["order_item_order_id"] == orders["order_id"], "inner")
    mult = F.col("order_rows")
    return joined.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum(mult).alias("lines"),
        F.sum(F.col("order_item_quantity") * mult).alias("units"),
        F.sum(F.col("order_item_subtotal").cast("double") * mult).alias("revenue"))


def fulfilled_sales_by_product_row(products: DataFrame, order_items: DataFrame,
                                   shop_orders: DataFrame) -> DataFrame:
    """Per product id present in products: name, category id and sales
    multiplied by the product's copies (lines, units, revenue)."""
    sales = fulfilled_sales_by_product_id(order_items, shop_orders)
    prods = product_copies(products)
    j = sales.join(prods, "product_id", "inner")
    c = F.col("copies")
    return j.select("product_id", "product_name", "product_category_id",
                    (F.col("lines") * c).alias("lines"), (F.col("units") * c).alias("units"),
                    (F.col("revenue") * c).alias("revenue"))


def revenue_by_product(products: DataFrame, order_items: DataFrame,
                       shop_orders: DataFrame) -> DataFrame:
    """Lines, units and revenue of fulfilled orders per product name (null names
    form one group)."""
    rows = fulfilled_sales_by_product_row(products, order_items, shop_orders)
    return rows.groupBy("product_name").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"))


def units_sold_by_product(products: DataFrame, order_items: DataFrame,
                          shop_orders: DataFrame) -> DataFrame:
    """Units sold in fulfilled orders per product name: product_name, orders.

    The column is named ``orders`` as in the published report, though it
    sums quantities. Ids sharing a name merge; null names form one group.
    """
    rows = fulfilled_sales_by_product_row(products, order_items, shop_orders)
    return rows.groupBy("product_name").agg(F.sum("units").alias("orders"))


def top_k(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """The first k rows by measure descending (nulls first), then key ascending
    by UTF-8 bytes (nulls first). Plans as a per-partition top-k and a merge."""
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_first()).limit(k)


def top_selling_products(products: DataFrame, order_items: DataFrame,
                         shop_orders: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most units sold in fulfilled orders."""
    return top_k(units_sold_by_product(products, order_items, shop_orders), "orders",
                 "product_name", k)


def catalog_hierarchy(products: DataFrame, categories: DataFrame,
                      departments: DataFrame) -> DataFrame:
    """The product dimension: one row per product id with its category and
    department names (nulls for null or unknown ids)."""
    prods = products.select("product_id", "product_name",
                            F.col("product_category_id").alias("category_id")).distinct()
    cats = categories.select("category_id", "category_name",
                             F.col("category_department_id").alias("department_id"))
    deps = departments.select("department_id", "department_name")
    return (prods.join(cats, "category_id", "left").join(deps, "department_id", "left")
            .select("product_id", "product_name", "category_id", "category_name",
                    "department_id", "department_name"))


def _sales_with_hierarchy(products, order_items, shop_orders, categories, departments):
    rows = fulfilled_sales_by_product_row(products, order_items, shop_orders)
    cats = categories.select(F.col("category_id").alias("product_category_id"), "category_name",
                             F.col("category_department_id").alias("department_id"))
    deps = departments.select("department_id", "department_name")
    return rows.join(cats, "product_category_id", "left").join(deps, "department_id", "left")


def sales_by_category_rollup(products: DataFrame, order_items: DataFrame,
                             shop_orders: DataFrame, categories: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Units and revenue per (department, category), department subtotals and a
    grand total. ``level`` is 'category', 'department' or 'total'; null names
    from missing ids form their own groups."""
    rows = _sales_with_hierarchy(products, order_items, shop_orders, categories, departments)
    rolled = rows.rollup("department_name", "category_name").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.grouping_id("department_name", "category_name").alias("gid"))
    return rolled.select(
        F.when(F.col("gid") == 0, "category").when(F.col("gid") == 1, "department")
        .otherwise("total").alias("level"),
        "department_name", "category_name", "units", "revenue")


def top_products_per_department(products: DataFrame, order_items: DataFrame,
                                shop_orders: DataFrame, categories: DataFrame,
                                departments: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling product names by units within each department.

    Products without a known department are left out. The window runs over
    per-(department, name) totals, whose size is bounded by the catalog.
    """
    rows = _sales_with_hierarchy(products, order_items, shop_orders, categories, departments)
    rows = rows.where(F.col("department_name").isNotNull())
    per = rows.groupBy("department_name", "product_name").agg(F.sum("units").alias("units"))
    w = Window.partitionBy("department_name").orderBy(
        F.col("units").desc_nulls_first(), F.col("product_name").asc_nulls_first())
    ranked = per.select("department_name", F.row_number().over(w).alias("rank"),
                        "product_name", "units")
    return ranked.where(F.col("rank") <= k)


def _items_per_order(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum("order_item_quantity").alias("item_units"),
        F.sum(F.col("order_item_subtotal").cast("double")).alias("item_revenue"))


def _orders_with_copies(shop_orders: DataFrame) -> DataFrame:
    """One row per order id (copies are identical) with its row count."""
    return shop_orders.groupBy("order_id", "order_date", "order_customer_id",
                               "order_status").agg(F.count(F.lit(1)).alias("order_rows"))


def daily_sales(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Fulfilled orders, joined item lines, units and revenue per order date."""
    orders = _orders_with_copies(shop_orders).where(
        F.col("order_status").isin(*FULFILLED_STATUSES))
    j = orders.join(_items_per_order(order_items), "order_id", "left")
    m = F.col("order_rows")
    return j.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("item_lines"), F.lit(0)) * m).alias("lines"),
        F.sum(F.col("item_units") * m).alias("units"),
        F.sum(F.col("item_revenue") * m).alias("revenue"))


def order_status_summary(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order rows, distinct orders, joined item lines and units per stored status."""
    orders = _orders_with_copies(shop_orders)
    j = orders.join(_items_per_order(order_items), "order_id", "left")
    m = F.col("order_rows")
    return j.groupBy("order_status").agg(
        F.sum(m).alias("order_rows"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("item_lines"), F.lit(0)) * m).alias("lines"),
        F.sum(F.col("item_units") * m).alias("units"))


def customer_order_summary(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer id (null is one group): orders, fulfilled orders, units and
    revenue of fulfilled orders, first and last order date."""
    orders = _orders_with_copies(shop_orders)
    j = orders.join(_items_per_order(order_items), "order_id", "left")
    m = F.col("order_rows")
    done = F.col("order_status").isin(*FULFILLED_STATUSES)
    return j.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("fulfilled"),
        F.sum(F.when(done, F.col("item_units") * m)).alias("units"),
        F.sum(F.when(done, F.col("item_revenue") * m)).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def fulfilled_baskets(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of fulfilled orders: an order counts
    if any of its rows has a fulfilled status."""
    orders = fulfilled_orders(shop_orders).select("order_id")
    items = order_items.select(F.col("order_item_order_id").alias("order_id"),
                               F.col("order_item_product_id").alias("product_id")).where(
        F.col("product_id").isNotNull())
    return items.join(orders, "order_id", "left_semi").distinct()


def basket_pair_counts(shop_orders: DataFrame, order_items: DataFrame,
                       min_orders: int = 2) -> DataFrame:
    """Pairs of products in the same fulfilled order: product_a < product_b and
    the number of orders holding both (at least ``min_orders``).

    A product in fewer than ``min_orders`` orders can't be part of such a
    pair and is left out before products are paired inside their orders.
    """
    baskets = fulfilled_baskets(shop_orders, order_items)
    common = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).where(
        F.col("_orders") >= min_orders)
    kept = baskets.join(common, "product_id", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    return (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                   & (F.col("a.product_id") < F.col("b.product_id")))
            .groupBy(F.col("a.product_id").alias("product_a"),
                     F.col("b.product_id").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))


def order_line_facts(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, categories: DataFrame,
                     departments: DataFrame) -> DataFrame:
    """Every order line once, with its order, product, category and department, and what is wrong with it.

    Rows of a table with the same id are copies. ``reason`` is null for a line whose order and
    product both exist; otherwise it names each fault ('no_order', 'unknown_order', 'no_product',
    'unknown_product', joined by ','). An order date of 1970-01-01 stands for an unknown one and
    becomes null. ``fulfilled`` is true for the statuses COMPLETE and CLOSED as written here.
    """
    placeholder = F.to_date(F.lit("1970-01-01"))
    lines = order_items.select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"),
        F.col("order_item_product_price").alias("price")).dropDuplicates(["order_item_id"])
    orders = shop_orders.select(
        F.col("order_id").alias("_order"), F.nullif("order_date", placeholder).alias("order_date"), "order_customer_id",
        F.coalesce(F.col("order_status").isin(*FULFILLED_STATUSES), F.lit(False)).alias("fulfilled")).dropDuplicates(["_order"])
    kinds = categories.select(F.col("category_id").alias("_category"), "category_name",
                              F.col("category_department_id").alias("_in")).dropDuplicates(["_category"])
    areas = departments.select(F.col("department_id").alias("_department"), "department_name").dropDuplicates(["_department"])
    catalog = (products.select(F.col("product_id").alias("_product"), "product_name", "product_category_id")
               .dropDuplicates(["_product"])
               .join(kinds, F.col("product_category_id") == F.col("_category"), "left")
               .join(areas, F.col("_in") == F.col("_department"), "left"))
    known = lines.join(orders, F.col("order_id") == F.col("_order"), "left").join(
        catalog, F.col("product_id") == F.col("_product"), "left")
    faults = F.concat_ws(
        ",", F.when(F.col("order_id").isNull(), "no_order").when(F.col("_order").isNull(), "unknown_order"),
        F.when(F.col("product_id").isNull(), "no_product").when(F.col("_product").isNull(), "unknown_product"))
    return known.select("order_item_id", "order_id", "order_date", "order_customer_id", "fulfilled", "product_id",
                        "product_name", "category_name", "department_name", "quantity", "subtotal", "price",
                        F.nullif(faults, F.lit("")).alias("reason"))
