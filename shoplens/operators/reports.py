"""Reports that combine traffic and sales: top-k lists, their disagreements,
full rank comparisons and the product funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import logs as ops
from shoplens.operators import sales, traffic
from shoplens.operators.sales import top_k
from shoplens.session import checkpoint_root


def top_browsed_products(records: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most compat product-page views: product_name, product_count."""
    return top_k(traffic.product_view_counts(records), "product_count", "product_name", k)


def top_browsing_hours(records: DataFrame, k: int = 10) -> DataFrame:
    """The k wall-clock hours of day with the most lines: hour, amount."""
    counts = traffic.hourly_request_counts(records)
    return counts.orderBy(F.col("amount").desc(), F.col("hour").asc()).limit(k)


def number_top_list(top: DataFrame, measure: str, key: str) -> DataFrame:
    """Adds ``rank`` 1..k to an already limited top-k list in top-k order.

    The window has no partition key, which is fine only because the input is
    the output of a limit (at most k rows).
    """
    w = Window.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_first())
    return top.withColumn("rank", F.row_number().over(w))


def sales_browse_anomalies(top_selling: DataFrame, top_browsed: DataFrame) -> DataFrame:
    """Products in one top list but not the other: product_name, side, rank, amount.

    ``side`` is 'sold_only' (rank and units in the selling list) or
    'browsed_only' (rank and views in the browsing list). Names match
    exactly; a null name never matches.
    """
    sold = number_top_list(top_selling, "orders", "product_name")
    browsed = number_top_list(top_browsed, "product_count", "product_name")
    sold_only = sold.join(browsed.select("product_name"),
                          sold["product_name"] == browsed["product_name"], "left_anti")
    browsed_only = browsed.join(sold.select("product_name"),
                                browsed["product_name"] == sold["product_name"], "left_anti")
    return sold_only.select("product_name", F.lit("sold_only").alias("side"), "rank",
                            F.col("orders").cast("bigint").alias("amount")).unionByName(
        browsed_only.select("product_name", F.lit("browsed_only").alias("side"), "rank",
                            F.col("product_count").cast("bigint").alias("amount")))


def global_row_number(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """Adds the 1-based position of each row in a total order, without
    moving all rows into one task.

    Rows are range-partitioned and sorted on the order, each row gets its
    position inside its partition, and a small table of per-partition row
    counts (one row per partition) gives each partition's offset.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    checkpoint_root(df.sparkSession)
    # Kept, so that positions and counts come from one and the same partitioning.
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mid")).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part"))
                                     - F.col("_n")).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    # The offsets have one row per partition, a bound known before the job.
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_offset") + local + 1).cast("int").alias(name))


def browse_sell_rank_comparison(records: DataFrame, products: DataFrame,
                                order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every product name's browse rank and sell rank and their gap.

    browse_rank orders all compat product counts, sell_rank all non-null
    names of units sold, both in top-k order. A name missing from one list
    has a null rank there, and a null gap.
    """
    browsed = traffic.product_view_counts(records)
    sold = sales.units_sold_by_product(products, order_items, shop_orders).where(
        F.col("product_name").isNotNull())
    b = global_row_number(browsed, [F.col("product_count").desc_nulls_first(),
                                    F.col("product_name").asc_nulls_first()], "browse_rank")
    s = global_row_number(sold, [F.col("orders").desc_nulls_first(),
                                 F.col("product_name").asc_nulls_first()], "sell_rank")
    j = b.select("product_name", "browse_rank").join(
        s.select("product_name", "sell_rank"), "product_name", "full_outer")
    return j.select("product_name", "browse_rank", "sell_rank",
                    (F.col("sell_rank") - F.col("browse_rank")).alias("rank_gap"))


def product_funnel(records: DataFrame, products: DataFrame, order_items: DataFrame,
                   shop_orders: DataFrame) -> DataFrame:
    """Per product name: route-form views and cart adds, units sold and the
    view-to-cart and cart-to-unit ratios."""
    lines = ops.routed_product_lines(ops.log_lines(records))
    inter = lines.groupBy("product_name").agg(
        F.count_if(~F.col("cart")).alias("views"), F.count_if(F.col("cart")).alias("cart_adds"))
    units = sales.units_sold_by_product(products, order_items, shop_orders).where(
        F.col("product_name").isNotNull()).withColumnRenamed("orders", "units")
    j = inter.join(units, "product_name", "full_outer")
    views = F.coalesce(F.col("views"), F.lit(0))
    carts = F.coalesce(F.col("cart_adds"), F.lit(0))
    return j.select(
        "product_name", views.alias("views"), carts.alias("cart_adds"), "units",
        F.when(views > 0, carts / views).alias("cart_rate"),
        F.when(carts > 0, F.col("units") / carts).alias("unit_rate"))


def views_without_catalog_match(records: DataFrame, products: DataFrame) -> DataFrame:
    """Route-form viewed names that equal no catalog product name: product_name, views."""
    views = traffic.product_view_counts_routed(records)
    names = products.select("product_name").where(F.col("product_name").isNotNull())
    return views.join(names, "product_name", "left_anti")


def category_view_sell_gap(records: DataFrame, products: DataFrame, order_items: DataFrame,
                           shop_orders: DataFrame, categories: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Browsing against buying per (department, category).

    views: route-form product-page views (no cart adds), grouped by the
    percent-decoded department and category of the URL. units: fulfilled
    units of the products in that catalog department and category. The two
    meet on exact names; either side may be missing. Each side's share of
    its own total shows where browsing and buying disagree: gap =
    view_share - unit_share (null where a side is missing).
    """
    lines = ops.log_lines(records)
    routes = ops.catalog_routes(lines).where(F.col("product").isNotNull() & ~F.col("cart"))
    names = ops.keep_non_null(
        routes, F.when(F.col("category").isNotNull(), F.struct(
            L.percent_decode("department").alias("department"),
            L.percent_decode("category").alias("category"))), "p", []).select("p.*")
    views = names.where(F.col("department").isNotNull() & F.col("category").isNotNull()) \
        .groupBy("department", "category").agg(F.count(F.lit(1)).alias("views"))
    rows = sales.fulfilled_sales_by_product_row(products, order_items, shop_orders)
    cats = categories.select(F.col("category_id").alias("product_category_id"), "category_name",
                             F.col("category_department_id").alias("department_id"))
    deps = departments.select("department_id", "department_name")
    sold = (rows.join(cats, "product_category_id").join(deps, "department_id")
            .groupBy(F.col("department_name").alias("department"),
                     F.col("category_name").alias("category"))
            .agg(F.sum("units").alias("units")))
    total_views = views.agg(F.sum("views")).first()[0] or 0
    total_units = sold.agg(F.sum("units")).first()[0] or 0
    j = views.join(sold, ["department", "category"], "full_outer")
    v_share = F.col("views") / F.lit(total_views) if total_views else F.lit(None)
    u_share = F.col("units") / F.lit(total_units) if total_units else F.lit(None)
    return j.select("department", "category", "views", "units",
                    v_share.cast("double").alias("view_share"),
                    u_share.cast("double").alias("unit_share"),
                    (v_share - u_share).cast("double").alias("gap"))


def name_words(text) -> F.Column:
    """Distinct words of a text in lower case: runs of letters, combining marks and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)))


def search_term_catalog_matches(records: DataFrame, products: DataFrame) -> DataFrame:
    """Per site search term: its requests and how many products have all of its words.

    A term is compared only with products that hold its rarest word, so a word that
    most names share brings no candidates unless it is searched alone. Returns term,
    requests and products (distinct ids; 0 where nothing fits).
    """
    terms = traffic.search_term_counts(records).select("term", "requests", name_words("term").alias("words"))
    names = products.where("product_id is not null").select(
        "product_id", name_words("product_name").alias("has")).distinct()
    held = names.select("product_id", "has", F.explode("has").alias("word"))
    common = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (terms.select("term", "words", F.explode("words").alias("word")).join(common, "word", "left")
              .groupBy("term", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("r"))
              .select("term", "words", F.col("r.word").alias("word")))
    fits = (rarest.join(held, "word").where(F.size(F.array_except("words", "has")) == 0)
            .groupBy("term").agg(F.count_distinct("product_id").alias("products")))
    return terms.join(fits, "term", "left").select(
        "term", "requests", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
