"""Runnable batch jobs: each reads the tables of one folder and returns the
report as a lazy DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the shop's
Parquet data sets (``access_log.parquet``, ``products.parquet``, ...). The
jobs read whole tables; nothing is sampled or capped except where a top-k
list is the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logs as log_ops
from shoplens.operators import customers, quality, reports, sales, traffic
from shoplens.sources.tables import ShopTables


def _t(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


# ---- log lines and parsing -------------------------------------------------

def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the landed log records: spool_file, line_no, line."""
    return log_ops.read_log_lines(_t(spark, folder).access_log)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed request table by request date, and other lines to a quarantine, and return
    the table: one row per line in combined log format."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "requests")
    records = _t(spark, folder).access_log
    publish.write_request_table(records, f"{work}/requests", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/requests").drop("request_date")


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines not in combined log format, with source position and reason."""
    return log_ops.quarantine_malformed_lines(_t(spark, folder).access_log)


def catalog_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that pass the strict product-count rule, with undecoded tail."""
    return log_ops.catalog_requests(_t(spark, folder).access_log)


# ---- traffic counts ---------------------------------------------------------

def request_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.request_line_counts(_t(spark, folder).access_log)


def catalog_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.catalog_path_counts(_t(spark, folder).access_log)


def product_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.product_interaction_counts(_t(spark, folder).access_log)


def department_category_views(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.department_category_views(_t(spark, folder).access_log)


def product_view_counts_routed(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.product_view_counts_routed(_t(spark, folder).access_log)


def unique_visitors_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.unique_visitors_by_product(_t(spark, folder).access_log)


def department_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.department_traffic_rollup(_t(spark, folder).access_log)


def hour_of_day_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hour_of_day_by_department(_t(spark, folder).access_log)


def traffic_by_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_by_date_hour(_t(spark, folder).access_log)


def status_code_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_code_counts_by_hour(_t(spark, folder).access_log)


def not_found_paths(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_paths(_t(spark, folder).access_log)


def bytes_by_page_kind(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_page_kind(_t(spark, folder).access_log)


def daily_unique_clients(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_unique_clients(_t(spark, folder).access_log)


def user_agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.user_agent_counts(_t(spark, folder).access_log)


def referer_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.referer_host_counts(_t(spark, folder).access_log)


def client_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.client_request_counts(_t(spark, folder).access_log)


def heavy_clients(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.heavy_clients(_t(spark, folder).access_log)


def search_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.search_term_counts(_t(spark, folder).access_log)


def navigation_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.navigation_transitions(_t(spark, folder).access_log)


# ---- sales -----------------------------------------------------------------

def units_sold_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.units_sold_by_product(t.products, t.order_items, t.shop_orders)


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.top_selling_products(t.products, t.order_items, t.shop_orders)


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.revenue_by_product(t.products, t.order_items, t.shop_orders)


def catalog_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.catalog_hierarchy(t.products, t.categories, t.departments)


def sales_by_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.sales_by_category_rollup(t.products, t.order_items, t.shop_orders,
                                          t.categories, t.departments)


def top_products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.top_products_per_department(t.products, t.order_items, t.shop_orders,
                                             t.categories, t.departments)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.daily_sales(t.shop_orders, t.order_items)


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.order_status_summary(t.shop_orders, t.order_items)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.customer_order_summary(t.shop_orders, t.order_items)


# ---- reports ---------------------------------------------------------------

def top_browsed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_browsed_products(_t(spark, folder).access_log)


def top_browsing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_browsing_hours(_t(spark, folder).access_log)


def sales_browse_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.sales_browse_anomalies(
        sales.top_selling_products(t.products, t.order_items, t.shop_orders),
        reports.top_browsed_products(t.access_log))


def browse_sell_rank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.browse_sell_rank_comparison(t.access_log, t.products, t.order_items,
                                               t.shop_orders)


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.product_funnel(t.access_log, t.products, t.order_items, t.shop_orders)


def views_without_catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.views_without_catalog_match(t.access_log, t.products)


# ---- data quality ----------------------------------------------------------

def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.orphan_order_items(t.order_items, t.shop_orders, t.products)


def duplicate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_items(_t(spark, folder).order_items)


def item_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.item_price_mismatches(_t(spark, folder).order_items)


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_conflicts(_t(spark, folder).products)


def validate_retail_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.validate_retail_tables(t.departments, t.categories, t.products,
                                          t.shop_orders, t.order_items)


def validate_spool_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_spool_files(_t(spark, folder).access_log)


def late_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_log_files(_t(spark, folder).access_log)


def dedupe_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed records without repeated landings as a clean data set, and return it."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "clean")
    publish.write_clean_records(_t(spark, folder).access_log, f"{work}/records")
    return spark.read.parquet(f"{work}/records")


# ---- publishing ------------------------------------------------------------

def _analysis_dirs(spark: SparkSession, label: str) -> str:
    from shoplens.session import new_work_dir
    return new_work_dir(spark, label)


def analyze_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product and hour count folders for all landed lines, then
    read both back as (output, key, n)."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "analyze")
    records = _t(spark, folder).access_log
    publish.analyze_logs(records, f"{work}/products", f"{work}/hours", f"{work}/set_aside")
    return publish.read_analysis(spark, f"{work}/products", f"{work}/hours")


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean sales table, one row per valid order line with all that is known about
    it, set other order lines aside with a reason, and return the table."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "mart")
    return publish.build_sales_mart(_t(spark, folder), f"{work}/sales", f"{work}/set_aside", "first")


def refresh_browsing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count product views into a count folder and load it into a fresh
    browsing table (twice: a rerun must give the same table)."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "browsing")
    records = _t(spark, folder).access_log
    publish.analyze_logs(records, f"{work}/products", f"{work}/hours")
    table = publish.browsing_table(f"browsing_{work.rsplit('-', 1)[-1]}", f"{work}/table")
    publish.refresh_browsing(spark, f"{work}/products", table, f"{work}/rejects-1")
    return publish.refresh_browsing(spark, f"{work}/products", table, f"{work}/rejects-2")


def refresh_browsing_hours_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per hour into a count folder, check it and load it into
    a fresh browsing-hours table (twice: a rerun must give the same table)."""
    from shoplens.plans import publish
    work = _analysis_dirs(spark, "hours")
    records = _t(spark, folder).access_log
    publish.analyze_logs(records, f"{work}/products", f"{work}/hours")
    table = publish.browsing_hours_table(f"browsinghours_{work.rsplit('-', 1)[-1]}",
                                         f"{work}/table")
    publish.refresh_browsing_hours(spark, f"{work}/hours", table)
    return publish.refresh_browsing_hours(spark, f"{work}/hours", table)


# ---- visits, graphs and sketches -----------------------------------------------

def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sessions
    return sessions.client_sessions(_t(spark, folder).access_log)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sessions
    return sessions.session_summary(sessions.client_sessions(_t(spark, folder).access_log))


def co_view_components(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sessions
    from shoplens.session import checkpoint_root
    checkpoint_root(spark)
    return sessions.co_view_components(_t(spark, folder).access_log)


def navigation_page_rank(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import graph
    from shoplens.session import checkpoint_root
    checkpoint_root(spark)
    return graph.navigation_page_rank(traffic.navigation_transitions(_t(spark, folder).access_log))


def approx_unique_visitors_by_product(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sketches
    return sketches.approx_unique_visitors_by_product(_t(spark, folder).access_log)


def approx_distinct_clients_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sketches
    return sketches.approx_distinct_clients_per_hour(_t(spark, folder).access_log)


def approx_top_paths(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sketches
    return sketches.approx_top_paths(_t(spark, folder).access_log)


def approx_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import sketches
    return sketches.approx_bytes_quantiles(_t(spark, folder).access_log)


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.basket_pair_counts(t.shop_orders, t.order_items)


# ---- learned answers -------------------------------------------------------------

def hourly_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import models
    return models.hourly_traffic_forecast(_t(spark, folder).access_log)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import models
    t = _t(spark, folder)
    return models.product_demand_forecast(t.products, t.order_items, t.shop_orders)


def product_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import models
    t = _t(spark, folder)
    return models.product_behaviour_clusters(t.access_log, t.products, t.order_items,
                                             t.shop_orders)


def crawler_detection_model(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators import models
    return models.crawler_detection_model(_t(spark, folder).access_log)


# ---- full count tables -----------------------------------------------------------

def product_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compat product-page views for every decoded name (the whole browsing table)."""
    return traffic.product_view_counts(_t(spark, folder).access_log)


def hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per wall-clock hour of day for every hour with traffic (the whole
    browsing-hours table)."""
    return traffic.hourly_request_counts(_t(spark, folder).access_log)


def category_view_sell_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Route-form product views against fulfilled units per department and category."""
    t = _t(spark, folder)
    return reports.category_view_sell_gap(t.access_log, t.products, t.order_items, t.shop_orders,
                                          t.categories, t.departments)


def cart_conversion_by_referer_host(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and visits with a cart add per entry referer host."""
    from shoplens.operators import sessions
    return sessions.cart_conversion_by_referer_host(_t(spark, folder).access_log)


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Three-page sequences inside visits with how often they occur."""
    from shoplens.operators import sessions
    return sessions.session_paths(_t(spark, folder).access_log)


def daily_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Route-form product views per wall-clock date and product name."""
    return traffic.daily_product_views(_t(spark, folder).access_log)


def returning_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients seen on more than one wall-clock date, with visits and span."""
    from shoplens.operators import sessions
    return sessions.returning_clients(_t(spark, folder).access_log)


def search_to_cart_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per search term and how many added to the cart afterwards."""
    from shoplens.operators import sessions
    return sessions.search_to_cart_by_term(_t(spark, folder).access_log)


def late_file_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Product and hour counts split into lines from on-time and late files."""
    return quality.late_file_count_drift(_t(spark, folder).access_log)


def visit_funnel_by_entry_page(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per entry page and how many reach a product page, cart and checkout."""
    from shoplens.operators import sessions
    return sessions.visit_funnel_by_entry_page(_t(spark, folder).access_log)


def abandoned_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that put each product into the cart, and those that never paid for it."""
    from shoplens.operators import sessions
    return sessions.abandoned_cart_products(_t(spark, folder).access_log)


def search_term_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How many catalog products each search term fits."""
    t = _t(spark, folder)
    return reports.search_term_catalog_matches(t.access_log, t.products)


def repeat_purchase_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers bought again on a later date."""
    t = _t(spark, folder)
    return customers.repeat_purchase_products(t.products, t.order_items, t.shop_orders)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first order, and how many order again."""
    return customers.customer_retention_cohorts(_t(spark, folder).shop_orders)


def anonymise_access_log(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the log that can be shared, and return its lines.

    The secret behind the aliases is the argument or the session setting
    ``spark.shoplens.aliasSecret``. Without either the job refuses to start, since aliases
    would differ from run to run.
    """
    secret = secret or spark.conf.get("spark.shoplens.aliasSecret", None)
    if not secret:
        raise ValueError("give a secret, or set spark.shoplens.aliasSecret")
    shared = log_ops.anonymise_access_log(_t(spark, folder).access_log, secret)
    shared.select(F.concat_ws(" ", "client", "ident", "auth_user", "rest")).write.text(
        _analysis_dirs(spark, "shared-log"))
    return shared


def also_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every product up to ten others that the same visits looked at."""
    from shoplens.operators import recommendations
    t = _t(spark, folder)
    return recommendations.also_viewed_products(t.access_log, t.products)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to offer to every customer, none of which they have bought."""
    from shoplens.operators import recommendations
    t = _t(spark, folder)
    return recommendations.product_recommendations(t.products, t.order_items, t.shop_orders)


def product_name_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog name that each viewed but unknown product name most likely means."""
    from shoplens.operators import similar_names
    t = _t(spark, folder)
    return similar_names.product_name_repairs(t.access_log, t.products)


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products of any size that are often bought in one order."""
    from shoplens.operators import patterns
    t = _t(spark, folder)
    return patterns.frequent_baskets(t.shop_orders, t.order_items)


def visit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of pages of any length that many visits go through."""
    from shoplens.operators import patterns
    return patterns.visit_sequences(_t(spark, folder).access_log)


def referer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Checkouts credited to the referring sites of all visits before them."""
    from shoplens.operators import attribution
    return attribution.referer_attribution(_t(spark, folder).access_log)


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with far more or fewer requests than the daily rhythm suggests."""
    return quality.traffic_anomalies(_t(spark, folder).access_log)


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers take to order again."""
    return customers.time_to_next_order(_t(spark, folder).shop_orders)
