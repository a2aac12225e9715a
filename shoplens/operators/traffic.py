"""Traffic counts over access-log lines.

Every count is a grouped aggregate, which Spark runs as a partial (map-side)
aggregate, one hash exchange on the key and a final aggregate. A key that
holds a large share of all lines (a crawler, a popular product) is therefore
reduced to one row per task before it is shuffled, so hot keys need no
salting. Counts of distinct clients are exact: Spark first de-duplicates
(key, client) pairs with the same partial/final scheme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import logs as ops


def sum_by_key(counts: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """64-bit sum of partial counts per key, merging counts of several runs."""
    return counts.groupBy(key).agg(F.sum(F.col(n).cast("bigint")).alias(n))


def product_view_counts(records: DataFrame) -> DataFrame:
    """Compat product-page views per form-decoded name: product_name, product_count.

    A view is a strict catalog request whose tail has exactly five segments;
    undecodable names are not counted.
    """
    lines = ops.log_lines(records)
    views = ops.compat_product_names(lines, kinds=("view",)).where(
        F.col("product_name").isNotNull())
    return views.groupBy("product_name").agg(F.count(F.lit(1)).alias("product_count"))


def hour_counts_text(records: DataFrame) -> DataFrame:
    """Lines per two-digit wall hour text of the raw line: key ('07'), n."""
    hours = ops.keep_non_null(ops.log_lines(records), L.line_wall_hour_text("line"), "key", [])
    return hours.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def hourly_request_counts(records: DataFrame) -> DataFrame:
    """Lines per wall-clock hour of day, dates folded together: hour, amount."""
    hours = ops.keep_non_null(ops.log_lines(records), L.line_wall_hour("line"), "hour", [])
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("amount"))


def request_line_counts(records: DataFrame) -> DataFrame:
    """Parsed lines per undecoded 'method path protocol': request, hits."""
    parsed = ops.parse_lines(ops.log_lines(records), keep=[])
    req = parsed.select(F.concat_ws(" ", "method", "path", "protocol").alias("request"))
    return req.groupBy("request").agg(F.count(F.lit(1)).alias("hits"))


def catalog_path_counts(records: DataFrame) -> DataFrame:
    """Strict catalog requests per undecoded tail (direct hits): tail, hits."""
    tails = ops.catalog_tails(ops.log_lines(records))
    return tails.groupBy("tail").agg(F.count(F.lit(1)).alias("hits"))


def product_interaction_counts(records: DataFrame) -> DataFrame:
    """Compat views, cart adds and their total per form-decoded product name."""
    names = ops.compat_product_names(ops.log_lines(records)).where(
        F.col("product_name").isNotNull())
    agg = names.groupBy("product_name").agg(
        F.count_if(F.col("kind") == "view").alias("views"),
        F.count_if(F.col("kind") == "cart").alias("cart_adds"))
    return agg.select("product_name", "views", "cart_adds",
                      (F.col("views") + F.col("cart_adds")).alias("product_count"))


def department_category_views(records: DataFrame) -> DataFrame:
    """Compat views per form-decoded department, category and product name."""
    cat = ops.compat_catalog_lines(ops.log_lines(records)).where(F.col("kind") == "view")
    parts = F.struct(L.form_decode(F.get("segments", 0)).alias("department"),
                     L.form_decode(F.get("segments", 2)).alias("category"),
                     L.form_decode(F.get("segments", 4)).alias("product_name"))
    dec = ops.keep_non_null(cat, parts, "p", []).select("p.*")
    ok = dec.where(F.col("department").isNotNull() & F.col("category").isNotNull()
                   & F.col("product_name").isNotNull())
    return ok.groupBy("department", "category", "product_name").agg(
        F.count(F.lit(1)).alias("views"))


def product_view_counts_routed(records: DataFrame) -> DataFrame:
    """Route-form product views per percent-decoded name ('+' kept): product_name, views."""
    prod = ops.routed_product_lines(ops.log_lines(records)).where(~F.col("cart"))
    return prod.groupBy("product_name").agg(F.count(F.lit(1)).alias("views"))


def unique_visitors_by_product(records: DataFrame) -> DataFrame:
    """Route-form product views and distinct client texts per product name."""
    prod = ops.routed_product_lines(ops.log_lines(records), fields=["client"]).where(~F.col("cart"))
    return prod.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("client").alias("visitors"))


def _decoded_route_lines(records: DataFrame, *keep_exprs) -> DataFrame:
    lines = ops.log_lines(records).select("line", *keep_exprs)
    keep = [c for c in lines.columns if c != "line"]
    r = ops.catalog_routes(lines, *keep)
    parts = F.struct(L.percent_decode("department").alias("department"),
                     F.when(F.col("category").isNotNull(), L.percent_decode("category"))
                     .alias("category"),
                     F.col("category").isNull().alias("no_category"))
    dec = ops.keep_non_null(r, parts, "p", keep).select(*keep, "p.*")
    return dec.where(F.col("department").isNotNull()
                     & (F.col("no_category") | F.col("category").isNotNull()))


def department_traffic_rollup(records: DataFrame) -> DataFrame:
    """Route-form catalog requests per department and category, with
    department subtotals and a grand total (a ROLLUP).

    ``level`` is 'category', 'department' or 'total'. Department pages have
    no category, so they count in their department's subtotal only.
    """
    dec = _decoded_route_lines(records)
    # Count per (department, category) first, so the rollup's row expansion
    # runs over that small table instead of over every line.
    pairs = dec.groupBy("department", "category").agg(F.count(F.lit(1)).alias("n"))
    rolled = pairs.rollup("department", "category").agg(
        F.sum("n").alias("hits"),
        F.grouping_id("department", "category").alias("gid"))
    # A null category at the detail level is a department page; those lines
    # are already inside the department subtotal, so that row is dropped.
    detail = (F.col("gid") == 0)
    return rolled.where(~detail | F.col("category").isNotNull()).select(
        F.when(detail, "category").when(F.col("gid") == 1, "department")
        .otherwise("total").alias("level"),
        "department", "category", "hits")


def hour_of_day_by_department(records: DataFrame) -> DataFrame:
    """Route-form catalog requests per percent-decoded department and wall hour."""
    r = ops.catalog_routes(ops.log_lines(records), fields=["ts_text"])
    dec = ops.keep_non_null(r, L.percent_decode("department"), "department", ["ts_text"]).select(
        "department", F.regexp_extract("ts_text", r"^[^:]*:(\d\d)", 1).alias("hh"))
    ok = dec.where(F.col("hh").rlike("^([01][0-9]|2[0-3])$"))
    return ok.groupBy("department", F.col("hh").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"))


def parsed_requests(records: DataFrame) -> DataFrame:
    """All parsed lines (no source columns): the base of the request reports."""
    return ops.parse_lines(ops.log_lines(records), keep=[])


def wall_clock_requests(records: DataFrame) -> DataFrame:
    """Parsed lines with a valid time: client, wall_date and wall hour (offset ignored)."""
    p = parsed_requests(records)
    wall = F.when(F.col("event_time").isNotNull(), F.struct(
        F.try_to_date(F.substring("ts_text", 1, 11), "dd/MMM/yyyy").alias("wall_date"),
        F.substring("ts_text", 13, 2).cast("int").alias("hour")))
    return ops.keep_non_null(p, wall, "w", ["client"]).select("client", "w.*")


def traffic_by_date_hour(records: DataFrame) -> DataFrame:
    """Requests and distinct clients per wall date and wall hour (dates kept apart)."""
    return wall_clock_requests(records).groupBy("wall_date", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"))


def status_code_counts_by_hour(records: DataFrame) -> DataFrame:
    """Requests per wall hour and status, with the status's share of the hour."""
    p = parsed_requests(records)
    hh = F.regexp_extract("ts_text", r"^[^:]*:(\d\d)", 1)
    valid = F.when(hh.rlike("^([01][0-9]|2[0-3])$"), hh)
    p = ops.keep_non_null(p, valid, "hh", ["status"])
    counts = p.groupBy(F.col("hh").cast("int").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"))
    # At most 24 x 1000 rows: the per-hour total is a window over a tiny result.
    per_hour = Window.partitionBy("hour")
    return counts.select("hour", "status", "requests",
                         (F.col("requests") / F.sum("requests").over(per_hour)).alias("share"))


def not_found_paths(records: DataFrame) -> DataFrame:
    """Paths answered with 404: path, hits, distinct clients."""
    p = parsed_requests(records).where(F.col("status") == 404)
    return p.groupBy("path").agg(F.count(F.lit(1)).alias("hits"),
                                 F.count_distinct("client").alias("clients"))


def page_kind(path) -> F.Column:
    """Kind of page of a request path: cart, product, category, department,
    catalog_other, search, static or site."""
    path = L.col_(path)
    # A route has its parts in this order, and each only with those before it.
    depth = F.size(F.array_remove(L.route_groups(path), ""))
    kinds = F.array(*map(F.lit, ("department", "category", "product", "cart")))
    return F.coalesce(F.get(kinds, depth - 1),
                      F.when(path.startswith("/department/"), "catalog_other")
                      .when(path.startswith("/search"), "search")
                      .when(path.startswith("/static/"), "static")
                      .otherwise("site"))


def bytes_by_page_kind(records: DataFrame) -> DataFrame:
    """Requests and bytes served per kind of page."""
    p = parsed_requests(records).select(page_kind("path").alias("kind"), "bytes")
    agg = p.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("bytes_known"),
        F.sum("bytes").alias("total_bytes"))
    return agg.select("kind", "requests", "bytes_known", "total_bytes",
                      (F.col("total_bytes") / F.col("bytes_known")).alias("avg_bytes"))


def daily_unique_clients(records: DataFrame) -> DataFrame:
    """Requests and distinct clients per wall-clock date."""
    p = wall_clock_requests(records)
    return p.groupBy("wall_date").agg(F.count(F.lit(1)).alias("requests"),
                                      F.count_distinct("client").alias("clients"))


def user_agent_counts(records: DataFrame) -> DataFrame:
    """Requests and distinct clients per exact user agent text."""
    p = parsed_requests(records)
    return p.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"),
                                       F.count_distinct("client").alias("clients"))


def referer_host(referer) -> F.Column:
    """Host of an http(s) referer as stored, null for '-', '' and anything else."""
    ref = L.col_(referer)
    host = F.regexp_extract(ref, r"^https?://([^/?]*)", 1)
    return F.when(ref.rlike(r"^https?://"), host)


def referer_host_counts(records: DataFrame) -> DataFrame:
    """Requests per referring host (null for direct visits and non-URLs)."""
    p = parsed_requests(records).select(referer_host("referer").alias("referer_host"))
    return p.groupBy("referer_host").agg(F.count(F.lit(1)).alias("requests"))


def client_request_counts(records: DataFrame) -> DataFrame:
    """Per client text: requests, distinct paths, first and last instant."""
    p = parsed_requests(records)
    return p.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("path").alias("paths"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def heavy_clients(records: DataFrame, threshold: int = 60) -> DataFrame:
    """Clients with more than ``threshold`` requests in one UTC clock minute.

    Returns client, the earliest busiest minute, its request count and the
    client's total timed requests. Per-minute counts are pre-aggregated, so a
    crawler's lines never sit in one task; only its minutes do.
    """
    p = parsed_requests(records).where(F.col("event_time").isNotNull())
    per_minute = p.groupBy("client", L.utc_minute("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"))
    best = per_minute.groupBy("client").agg(
        F.max_by("minute", F.struct(F.col("n"), -F.unix_seconds("minute"))).alias("peak_minute"),
        F.max("n").alias("peak_requests"), F.sum("n").alias("total_requests"))
    return best.where(F.col("peak_requests") > threshold).select(
        "client", "peak_minute", "peak_requests", "total_requests")


def search_term_counts(records: DataFrame) -> DataFrame:
    """Requests and distinct clients per form-decoded site search term."""
    p = parsed_requests(records).where(F.col("path").startswith("/search?"))
    query = F.substring(F.col("path"), len("/search?") + 1, 1 << 30)
    raw = F.regexp_extract(query, r"(?:^|&)q=([^&]*)", 1)
    t = ops.keep_non_null(p, F.when(query.rlike(r"(?:^|&)q="), L.form_decode(raw)), "term",
                          ["client"])
    return t.groupBy("term").agg(F.count(F.lit(1)).alias("requests"),
                                 F.count_distinct("client").alias("clients"))


SITE_ORIGIN = "http://shop.example.test"


def navigation_transitions(records: DataFrame, site_origin: str = SITE_ORIGIN) -> DataFrame:
    """In-site moves from the referring page to the requested page: from_path, to_path, moves."""
    prefix = site_origin.rstrip("/") + "/"
    p = parsed_requests(records).where(F.col("referer").startswith(prefix))
    moves = p.select(F.substring(F.col("referer"), len(prefix), 1 << 30).alias("from_path"),
                     F.col("path").alias("to_path"))
    return moves.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("moves"))


def daily_product_views(records: DataFrame) -> DataFrame:
    """Route-form product views per wall-clock date and percent-decoded name:
    wall_date, product_name, views. Lines without a valid time are left out."""
    prod = ops.routed_product_lines(ops.log_lines(records), fields=["ts_text"]).where(~F.col("cart"))
    dated = ops.keep_non_null(prod, L.wall_date("ts_text"), "wall_date", ["product_name"])
    return dated.groupBy("wall_date", "product_name").agg(F.count(F.lit(1)).alias("views"))
