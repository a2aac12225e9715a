"""Visits (sessions) of clients, visit summaries and co-viewed product groups.

A visit is a run of one client's timed requests with no silence longer than
30 minutes. The obvious plan, a window over all of a client's lines, puts a
crawler's lines into a single task. Here the lines of one client and second
are aggregated first, so that an hour of a client has 3,600 rows at most.
These are sorted per (client, hour bucket): inside a bucket they are cut into
partial visits wherever a gap exceeds 30 minutes, and each partial visit is
aggregated right there. Partial visits (one row per active hour or visit of
a client) are then stitched together per client with a small window: a
partial visit continues the previous one unless it was cut inside its
bucket or the silence since the previous one exceeds the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import logs as log_ops

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600


def timed_requests(records: DataFrame, *extra: str) -> DataFrame:
    """Parsed lines with a valid time: client, event_time, path, product_view,
    cart_add, product_raw and any ``extra`` parsed columns.

    product_view and cart_add follow the route form of the request path.
    """
    parsed = log_ops.parse_lines(log_ops.log_lines(records), keep=[])
    parsed = parsed.where(F.col("event_time").isNotNull())
    staged = parsed.select("client", "event_time", "path", *extra,
                           L.route_groups("path").alias("_r"))
    product = F.col("_r")[2] != ""
    cart = F.col("_r")[3] != ""
    return staged.select("client", "event_time", "path", *extra,
                         F.coalesce(product & ~cart, F.lit(False)).alias("product_view"),
                         F.coalesce(product & cart, F.lit(False)).alias("cart_add"),
                         F.col("_r")[2].alias("product_raw"))


def _partial_visits(requests: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Requests with ``_bucket`` and ``_part``: the index (from 1) of the
    partial visit inside the client's bucket."""
    gap = gap_seconds * 1_000_000
    r = requests.withColumn("_t", F.unix_micros("event_time")).withColumn(
        "_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    w = Window.partitionBy("client", "_bucket").orderBy("_t")
    prev = F.lag("_t").over(w)
    r = r.withColumn("_cut", (prev.isNull() | ((F.col("_t") - prev) > gap)).cast("int"))
    return r.withColumn("_part", F.sum("_cut").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _stitch(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Adds ``_visit`` (a per-client visit number) to partial visits with
    ``_first`` and ``_last`` instants (micros)."""
    w = Window.partitionBy("client").orderBy("_bucket", "_part")
    prev_last = F.lag("_last").over(w)
    starts = ((F.col("_part") > 1) | prev_last.isNull()
              | ((F.col("_first") - prev_last) > gap_seconds * 1_000_000))
    return parts.withColumn("_starts", starts.cast("int")).withColumn(
        "_visit", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)))


def client_sessions(records: DataFrame, gap_seconds: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per visit: client, session_start, session_end, requests,
    product_views, cart_adds."""
    seconds = timed_requests(records).groupBy("client", "event_time").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("product_view").alias("_views"),
        F.count_if("cart_add").alias("_carts"))
    parts = _partial_visits(seconds, gap_seconds, bucket_seconds).groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        *(F.sum(c).alias(c) for c in ("_n", "_views", "_carts")))
    visits = _stitch(parts, gap_seconds).groupBy("client", "_visit").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"),
        F.sum("_n").alias("requests"), F.sum("_views").alias("product_views"),
        F.sum("_carts").alias("cart_adds"))
    return visits.select("client", F.timestamp_micros("_start").alias("session_start"),
                         F.timestamp_micros("_end").alias("session_end"),
                         "requests", "product_views", "cart_adds")


def assign_sessions(requests: DataFrame, gap_seconds: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``session_start`` to each timed request (columns client, event_time).

    A request starts a visit when it is the client's first or comes more
    than ``gap_seconds`` after the previous one; equal instants stay
    together. Visits are cut from the distinct seconds of each client, and each
    request then looks up its second.
    """
    seconds = _partial_visits(requests.select("client", "event_time").distinct(), gap_seconds, bucket_seconds)
    parts = seconds.groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    stitched = _stitch(parts, gap_seconds)
    first = stitched.groupBy("client", "_visit").agg(F.min("_first").alias("_start"))
    mapping = stitched.join(first, ["client", "_visit"]).select(
        "client", "_bucket", "_part", "_start")
    starts = seconds.join(mapping, ["client", "_bucket", "_part"]).select(
        "client", "event_time", F.timestamp_micros("_start").alias("session_start"))
    return requests.join(starts, ["client", "event_time"]).select(*requests.columns, "session_start")


def visits_of(seconds: DataFrame, *measures: Column) -> DataFrame:
    """Partial visits with the number of the visit that they belong to.

    ``seconds`` has client, event_time and what the ``measures``, aggregates over the rows of a
    partial visit, need; ``_t`` is a row's instant. Returns client, _visit (from 1 in order of
    time), _first and _last (instants in microseconds) and the measures.
    """
    parts = _partial_visits(seconds, GAP_SECONDS, BUCKET_SECONDS).groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), *measures)
    return _stitch(parts, GAP_SECONDS)


def session_summary(sessions: DataFrame) -> DataFrame:
    """Per UTC date of visit start: visits, mean requests, mean minutes,
    one-request visits and visits with a cart add."""
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 6e7
    return sessions.groupBy(L.utc_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("requests").alias("avg_requests"),
        F.avg(minutes).alias("avg_minutes"),
        F.count_if(F.col("requests") == 1).alias("bounces"),
        F.count_if(F.col("cart_adds") > 0).alias("cart_sessions"))


def session_product_views(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Distinct (client, session_start, product_name) of route-form product
    views, names percent-decoded with '+' kept; undecodable names dropped."""
    s = assign_sessions(timed_requests(records), gap_seconds)
    v = s.where("product_view").select("client", "session_start",
                                       L.percent_decode("product_raw").alias("product_name"))
    return v.where(F.col("product_name").isNotNull()).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest-label propagation over an undirected graph.

    ``edges`` (src, dst) and ``nodes`` (node) are string ids. Returns node,
    component = the smallest id (by bytes) connected to it. Each round joins
    labels to edges and keeps the smallest label seen per node; rounds stop
    when no label changes (at most the graph's diameter plus one). Labels are
    checkpointed each round to cut the lineage.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    # Checkpoint (cut the lineage), then partition by source once and cache:
    # a cached table keeps its partitioning, so each round shuffles only the
    # labels, not the edges.
    n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = both.checkpoint().repartition(n_parts, "src").persist()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        best = offers.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        new_labels = best.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new_labels
        if not changed:
            break
    both.unpersist()
    return labels.withColumnRenamed("label", "component")


def co_view_components(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Products linked by being viewed in one visit, grouped transitively.

    Each visit links every viewed name to the visit's smallest name (a star
    rather than all pairs), which keeps the same connectivity with one edge
    per name. Returns product_name, component (smallest name of its group)
    and size (names in the group).
    """
    views = session_product_views(records, gap_seconds).persist()
    hub = views.groupBy("client", "session_start").agg(F.min("product_name").alias("_hub"))
    edges = views.join(hub, ["client", "session_start"]).where(
        F.col("product_name") != F.col("_hub")).select(
        F.col("product_name").alias("src"), F.col("_hub").alias("dst"))
    nodes = views.select(F.col("product_name").alias("node")).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "component").select(F.col("node").alias("product_name"),
                                               "component", "size")
    views.unpersist()
    return out


def cart_conversion_by_referer_host(records: DataFrame, gap_seconds: int = GAP_SECONDS,
                                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Visits and visits with a cart add per entry referer host.

    A visit's entry host is the referring host of its first request (null
    for direct visits and referers that are not http(s) URLs; among requests
    at the same first instant the smallest host wins, nulls first).
    Returns referer_host, visits, cart_visits and conversion
    (cart_visits / visits).
    """
    from shoplens.operators.traffic import referer_host
    t = timed_requests(records, "referer").withColumn("_host", referer_host("referer"))
    seconds = t.groupBy("client", "event_time").agg(
        F.min(F.struct("_host")).getField("_host").alias("_host"), F.max("cart_add").alias("cart_add"))
    lines = _partial_visits(seconds, gap_seconds, bucket_seconds)
    order = F.struct(F.col("_t"), F.col("_host"))
    parts = lines.groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.min_by("_host", order).alias("_entry"), F.max("cart_add").alias("_cart"))
    entry_order = F.struct(F.col("_first"), F.col("_entry"))
    visits = _stitch(parts, gap_seconds).groupBy("client", "_visit").agg(
        F.min_by("_entry", entry_order).alias("referer_host"), F.max("_cart").alias("_cart"))
    out = visits.groupBy("referer_host").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_cart").alias("cart_visits"))
    return out.select("referer_host", "visits", "cart_visits",
                      (F.col("cart_visits") / F.col("visits")).alias("conversion"))


def session_paths(records: DataFrame, gap_seconds: int = GAP_SECONDS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Three-page sequences inside visits: first_path, second_path,
    third_path and occurrences (how many times a visit requested the three
    paths one after another).

    Requests of a visit are ordered by instant, ties by path text. Inside a
    (client, hour) bucket the two previous paths come from lags; for the
    first two requests of a bucket they come from the last two paths of the
    previous two partial visits of the same visit (each partial visit holds
    at least one request, so two of them always suffice).
    """
    gap = gap_seconds * 1_000_000
    t = timed_requests(records).select("client", "event_time", "path")
    r = t.withColumn("_t", F.unix_micros("event_time")).withColumn(
        "_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    w = Window.partitionBy("client", "_bucket").orderBy("_t", "path")
    prev_t = F.lag("_t").over(w)
    r = r.withColumn("_cut", (prev_t.isNull() | ((F.col("_t") - prev_t) > gap)).cast("int"))
    r = r.withColumn("_part", F.sum("_cut").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wp = Window.partitionBy("client", "_bucket", "_part").orderBy("_t", "path")
    r = (r.withColumn("_pos", F.row_number().over(wp))
         .withColumn("_p1", F.lag("path", 1).over(wp))
         .withColumn("_p2", F.lag("path", 2).over(wp)))
    parts = r.groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.max_by(F.struct("_p1", "path"), "_pos").alias("_tail"))
    stitched = _stitch(parts, gap_seconds)
    # Last two paths of each partial visit, oldest first ([x] for one request).
    tail = F.filter(F.array(F.col("_tail._p1"), F.col("_tail.path")), lambda x: x.isNotNull())
    wv = Window.partitionBy("client", "_visit").orderBy("_bucket", "_part")
    before = F.flatten(F.collect_list(tail).over(wv.rowsBetween(-2, -1)))
    carried = stitched.select("client", "_bucket", "_part",
                              F.when(F.col("_starts") == 1, F.array().cast("array<string>"))
                              .otherwise(before).alias("_before"))
    j = r.join(carried, ["client", "_bucket", "_part"])
    n = F.size("_before")
    first = F.when(F.col("_pos") >= 3, F.col("_p2")).when(
        F.col("_pos") == 2, F.when(n >= 1, F.element_at("_before", -1))).otherwise(
        F.when(n >= 2, F.element_at("_before", -2)))
    second = F.when(F.col("_pos") >= 2, F.col("_p1")).otherwise(
        F.when(n >= 1, F.element_at("_before", -1)))
    triples = j.select(first.alias("first_path"), second.alias("second_path"),
                       F.col("path").alias("third_path"))
    return triples.where(F.col("first_path").isNotNull() & F.col("second_path").isNotNull()) \
        .groupBy("first_path", "second_path", "third_path").agg(
            F.count(F.lit(1)).alias("occurrences"))


def returning_clients(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Clients seen on more than one wall-clock date: client, days (distinct
    wall dates with requests), visits, first_date, last_date and span_days
    (days from first to last date)."""
    from shoplens.operators.traffic import wall_clock_requests
    dates = wall_clock_requests(records).groupBy("client").agg(
        F.count_distinct("wall_date").alias("days"), F.min("wall_date").alias("first_date"),
        F.max("wall_date").alias("last_date"))
    visits = client_sessions(records, gap_seconds).groupBy("client").agg(
        F.count(F.lit(1)).alias("visits"))
    j = dates.where(F.col("days") > 1).join(visits, "client")
    return j.select("client", "days", "visits", "first_date", "last_date",
                    F.datediff("last_date", "first_date").alias("span_days"))


def search_to_cart_by_term(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per site search term: the visits that searched it and how many of them
    added to the cart later in the same visit.

    The term is the form-decoded first 'q=' parameter of a '/search?' path
    (undecodable terms left out). A visit counts as converted when it has a
    cart add at an instant after its first search for the term. Returns
    term, visits, cart_visits and rate (cart_visits / visits).
    """
    t = timed_requests(records)
    query = F.substring(F.col("path"), len("/search?") + 1, 1 << 30)
    term = F.when(F.col("path").startswith("/search?") & query.rlike(r"(?:^|&)q="),
                  L.form_decode(F.regexp_extract(query, r"(?:^|&)q=([^&]*)", 1)))
    s = assign_sessions(t.withColumn("term", term), gap_seconds)
    searches = s.where(F.col("term").isNotNull()).groupBy("client", "session_start", "term").agg(
        F.min("event_time").alias("_searched"))
    carts = s.where("cart_add").groupBy("client", "session_start").agg(
        F.max("event_time").alias("_last_cart"))
    j = searches.join(carts, ["client", "session_start"], "left")
    out = j.groupBy("term").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("_last_cart") > F.col("_searched")).alias("cart_visits"))
    return out.select("term", "visits", "cart_visits",
                      (F.col("cart_visits") / F.col("visits")).alias("rate"))


def visit_funnel_by_entry_page(records: DataFrame, gap_seconds: int = GAP_SECONDS,
                               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per entry page of a visit: visits, and how many of them reached a
    product page, a cart add and the checkout.

    The entry page is the path of the visit's first request (ties at that
    instant broken by the smaller path). A product page or cart add follows
    the route form of the path; the checkout is a path starting '/checkout'.
    Returns entry_page, visits, product_visits, cart_visits, checkout_visits.
    """
    t = timed_requests(records).withColumn("_checkout", F.col("path").startswith("/checkout"))
    seconds = t.groupBy("client", "event_time").agg(
        F.min("path").alias("path"), *(F.max(c).alias(c) for c in ("product_view", "cart_add", "_checkout")))
    lines = _partial_visits(seconds, gap_seconds, bucket_seconds)
    parts = lines.groupBy("client", "_bucket", "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.min_by("path", F.struct("_t", "path")).alias("_entry"),
        F.max("product_view").alias("_pv"), F.max("cart_add").alias("_ca"),
        F.max("_checkout").alias("_co"))
    visits = _stitch(parts, gap_seconds).groupBy("client", "_visit").agg(
        F.min_by("_entry", F.struct("_first", "_entry")).alias("entry_page"),
        F.max("_pv").alias("_pv"), F.max("_ca").alias("_ca"), F.max("_co").alias("_co"))
    return visits.groupBy("entry_page").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_pv").alias("product_visits"),
        F.count_if("_ca").alias("cart_visits"), F.count_if("_co").alias("checkout_visits"))


def abandoned_cart_products(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per product name: visits that put it into the cart, and those that left it there.

    A visit abandons a name if no request for '/checkout' comes at or after its last
    cart add of that name. Returns product_name (percent-decoded, '+' kept; undecodable
    names left out), cart_visits, abandoned_visits and abandoned_share.
    """
    steps = timed_requests(records).where(F.col("cart_add") | (F.col("path") == "/checkout"))
    seen = assign_sessions(timed_requests(records).select("client", "event_time").distinct(), gap_seconds)
    steps = steps.join(seen, ["client", "event_time"]).groupBy("client", "session_start", "product_raw", "cart_add").agg(
        F.max("event_time").alias("_last"))
    carts = steps.where("cart_add").select("client", "session_start", "_last",
                                           L.percent_decode("product_raw").alias("product_name"))
    carts = carts.where("product_name is not null").groupBy("client", "session_start", "product_name").agg(
        F.max("_last").alias("_added"))
    checkouts = steps.where("not cart_add").groupBy("client", "session_start").agg(F.max("_last").alias("_paid"))
    left = F.coalesce(F.col("_paid") < F.col("_added"), F.lit(True))
    out = carts.join(checkouts, ["client", "session_start"], "left").groupBy("product_name").agg(
        F.count(F.lit(1)).alias("cart_visits"), F.count_if(left).alias("abandoned_visits"))
    return out.withColumn("abandoned_share", F.col("abandoned_visits") / F.col("cart_visits"))
