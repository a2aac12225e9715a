"""Data-quality jobs: dangling references, repeated rows, price checks, log
file checks and removal of repeated landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import logs as ops
from shoplens.session import materialize

#: Up to so many file names are sent to every task.
MOST_SENT_FILES = 1_000_000


def _key_flags(df: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    """Distinct non-null keys of a table with a constant true flag, for
    null-safe existence tests through a left join."""
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def orphan_order_items(order_items: DataFrame, shop_orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Order lines whose order or product does not exist (null ids match nothing).

    reason: 'no_order', 'no_product' or 'no_order_no_product'. Repeated
    order lines are repeated.
    """
    orders = _key_flags(shop_orders, "order_id", "_oid", "_has_order")
    prods = _key_flags(products, "product_id", "_pid", "_has_product")
    items = order_items.select("order_item_id", "order_item_order_id", "order_item_product_id")
    j = (items.join(orders, items["order_item_order_id"] == orders["_oid"], "left")
         .join(prods, items["order_item_product_id"] == prods["_pid"], "left"))
    no_order = F.col("_has_order").isNull()
    no_product = F.col("_has_product").isNull()
    return j.where(no_order | no_product).select(
        "order_item_id", "order_item_order_id", "order_item_product_id",
        F.when(no_order & no_product, "no_order_no_product")
        .when(no_order, "no_order").otherwise("no_product").alias("reason"))


def duplicate_order_items(order_items: DataFrame) -> DataFrame:
    """Order line ids on more than one row, with the number of rows."""
    counts = order_items.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def item_price_mismatches(order_items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Order lines whose subtotal differs from quantity x price by more than
    ``tolerance``, computed in double from the stored values. Identical
    repeated rows give one row."""
    q = F.col("order_item_quantity")
    price = F.col("order_item_product_price")
    sub = F.col("order_item_subtotal")
    expected = q.cast("double") * price.cast("double")
    diff = sub.cast("double") - expected
    bad = order_items.where(q.isNotNull() & price.isNotNull() & sub.isNotNull()
                            & (F.abs(diff) > tolerance))
    return bad.select("order_item_id", q.alias("quantity"), price.alias("price"),
                      sub.alias("subtotal"), expected.alias("expected"),
                      diff.alias("difference")).dropDuplicates(["order_item_id"])


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Non-null product names held by two or more product ids, with the ids."""
    pairs = products.select("product_name", "product_id").where(
        F.col("product_name").isNotNull()).distinct()
    g = pairs.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("ids"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"))
    return g.where(F.col("ids") > 1)


def _table_summary(name: str, df: DataFrame, id_col: str, dangling, null_refs) -> DataFrame:
    """One summary row; ``df`` may carry flag columns that depend only on the row.

    Rows are first grouped by all their columns, so whole-row repeats are
    counted by the same aggregate that counts rows and ids.
    """
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    c = F.col("_copies")
    out = g.agg(F.sum(c).alias("rows"),
                F.count_distinct(id_col).alias("distinct_ids"),
                F.count(F.lit(1)).alias("_distinct_rows"),
                F.coalesce(F.sum(F.when(dangling, c)), F.lit(0)).cast("bigint").alias("dangling"),
                F.coalesce(F.sum(F.when(null_refs, c)), F.lit(0)).cast("bigint")
                .alias("null_refs"))
    return out.select(F.lit(name).alias("table_name"), "rows", "distinct_ids",
                      (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                      "dangling", "null_refs")


def validate_retail_tables(departments: DataFrame, categories: DataFrame, products: DataFrame,
                           shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per retail table: rows, distinct ids, repeated rows, dangling and null references."""
    deps = _key_flags(departments, "department_id", "_did", "_has_dep")
    cats_keys = _key_flags(categories, "category_id", "_cid", "_has_cat")
    orders = _key_flags(shop_orders, "order_id", "_oid", "_has_order")
    prods = _key_flags(products, "product_id", "_pid", "_has_product")

    cats = categories.join(deps, categories["category_department_id"] == deps["_did"], "left")
    cat_ref = F.col("category_department_id")
    prod = products.join(cats_keys, products["product_category_id"] == cats_keys["_cid"], "left")
    prod_ref = F.col("product_category_id")
    items = (order_items.join(orders, order_items["order_item_order_id"] == orders["_oid"], "left")
             .join(prods, order_items["order_item_product_id"] == prods["_pid"], "left"))

    no = F.lit(False)
    parts = [
        _table_summary("departments", departments, "department_id", no, no),
        _table_summary("categories", cats.select(*categories.columns, "_has_dep"),
                       "category_id", cat_ref.isNotNull() & F.col("_has_dep").isNull(),
                       cat_ref.isNull()),
        _table_summary("products", prod.select(*products.columns, "_has_cat"), "product_id",
                       prod_ref.isNotNull() & F.col("_has_cat").isNull(), prod_ref.isNull()),
        _table_summary("shop_orders", shop_orders, "order_id", no, no),
        _table_summary("order_items", items.select(*order_items.columns, "_has_order",
                                                   "_has_product"),
                       "order_item_id",
                       F.col("_has_order").isNull() | F.col("_has_product").isNull(),
                       F.col("order_item_order_id").isNull()
                       | F.col("order_item_product_id").isNull()),
    ]
    # The flag columns are constant per source row, so whole-row distinctness
    # of the joined table equals that of the source table.
    return reduce(lambda a, b: a.unionByName(b), parts)


def _file_times(records: DataFrame) -> DataFrame:
    """Per spool file: lines, parsed lines and the first/last request instant."""
    lines = ops.log_lines(records, "spool_file")
    # The regex result passes a one-row explode so the aggregate below reads
    # it instead of re-running it per use.
    staged = lines.select("spool_file", L.combined_groups("line").alias("_g"))
    parsed = staged.select("spool_file", F.explode(F.array("_g")).alias("g"))
    timed = parsed.select("spool_file", F.col("g").isNotNull().alias("ok"),
                          L.event_time(F.col("g")[3]).alias("t"))
    return timed.groupBy("spool_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("parsed"),
        F.min("t").alias("first_time"), F.max("t").alias("last_time"))


def validate_spool_files(records: DataFrame) -> DataFrame:
    """Per landed file: records, distinct records, lines, parsed and malformed
    lines, request-time range, arrival and an 'ok'/'flagged' status."""
    rec = records.groupBy("spool_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("line_no").alias("distinct_records"),
        F.min("arrived_at").alias("arrived_at"))
    j = rec.join(_file_times(records), "spool_file", "inner")
    malformed = F.col("lines") - F.col("parsed")
    return j.select(
        "spool_file", "records", "distinct_records", "lines", "parsed",
        malformed.alias("malformed"), "first_time", "last_time", "arrived_at",
        F.when((malformed == 0) & (F.col("records") == F.col("distinct_records")), "ok")
        .otherwise("flagged").alias("status"))


def late_log_files(records: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files that arrived more than ``max_delay_hours`` after their latest request."""
    arrived = records.groupBy("spool_file").agg(
        L.ntz_as_utc(F.min("arrived_at")).alias("arrived_at"))
    times = _file_times(records).where(F.col("last_time").isNotNull())
    j = times.join(arrived, "spool_file", "inner")
    delay = (F.unix_micros("arrived_at") - F.unix_micros("last_time")) / 3.6e9
    return j.where(delay > max_delay_hours).select(
        "spool_file", "last_time", "arrived_at", delay.alias("delay_hours"))


def _of_files(records: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Records of the listed files ('left_semi') or of all others ('left_anti')."""
    names = files.select(F.col("spool_file").alias("_file"))
    # A list of usual length goes to the records, which then aren't shuffled.
    names = F.broadcast(names) if names.count() <= MOST_SENT_FILES else names
    return records.join(names, F.expr("spool_file <=> _file"), how)


def dedupe_log_records(records: DataFrame) -> DataFrame:
    """Landed records without repeated landings.

    First one row per (spool_file, line_no). Then files whose values, in
    line_no order, form the same list are copies; of each group only the
    file with the earliest arrival (then the smaller name by bytes) is kept.

    A file's content is fingerprinted with order-aware hashes of
    (place in the file, value) summed per file, for which only hashes of the
    values are shuffled. Files sharing a fingerprint are then checked line by
    line against the group's kept file, so a hash collision can never drop a
    file. Only files with repeated rows have them removed; the records of all
    others are passed on where they are read.
    """
    records = records.select("spool_file", "line_no", "arrived_at", "value")
    lines = records.groupBy(
        "spool_file", "line_no", "arrived_at", F.xxhash64("value").alias("v1"),
        F.hash(F.col("value"), F.lit("copy-check")).alias("v2")).agg(F.count(F.lit(1)).alias("rows"))
    # Copies may be numbered differently, so lines are compared by their
    # place in the file. Landed files are of bounded size.
    place = F.row_number().over(Window.partitionBy("spool_file").orderBy("line_no")).alias("place")
    files = materialize(lines.select("*", place).groupBy("spool_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rows").alias("rows"),
        F.sum(F.xxhash64("place", "v1").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("v2", "place").cast("decimal(38,0)")).alias("h2"), F.min("arrived_at").alias("first_arrival")))
    fp = ["n", "h1", "h2"]
    keeper = files.groupBy(*fp).agg(
        F.min_by("spool_file", F.struct("first_arrival", "spool_file")).alias("keeper"))
    pairs = materialize(files.join(keeper, fp).where(F.col("spool_file") != F.col("keeper")).select(
        F.col("spool_file").alias("cand"), "keeper", "n"))
    # Verify each candidate copy against its kept file, line by line. Only
    # the records of suspected copies and of their kept files take part.
    suspects = pairs.select(F.explode(F.array("cand", "keeper")).alias("spool_file")).distinct()
    rec = _of_files(records, suspects, "left_semi").distinct().select("spool_file", "value", place)
    a = rec.select(F.col("spool_file").alias("cand"), "place", F.col("value").alias("va"))
    b = rec.select(F.col("spool_file").alias("keeper"), "place", F.col("value").alias("vb"))
    cmp = (pairs.join(a, "cand").join(b, ["keeper", "place"], "left")
           .groupBy("cand", "n").agg(F.count_if(F.col("va") == F.col("vb")).alias("same")))
    copies = materialize(cmp.where(F.col("same") == F.col("n")).select(F.col("cand").alias("spool_file")))
    repeated = files.where(F.col("rows") > F.col("n")).select("spool_file").join(copies, "spool_file", "left_anti")
    return _of_files(records, copies.union(repeated), "left_anti").union(
        _of_files(records, repeated, "left_semi").distinct())


def late_file_count_drift(records: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """How much of each count comes from late files.

    Late files are those of :func:`late_log_files`. For the compat product
    views per name (output 'products') and the lines per wall hour text
    (output 'hours'), returns output, key, on_time (lines from other files),
    late (lines from late files) and late_share = late / (on_time + late):
    the part a refresh made before the late files landed would miss.
    """
    late = late_log_files(records, max_delay_hours).select("spool_file").withColumn(
        "_late", F.lit(True))
    flagged = records.join(late, "spool_file", "left").withColumn(
        "_late", F.coalesce("_late", F.lit(False)))
    lines = ops.log_lines(flagged, "_late")
    names = ops.compat_product_names(lines, "_late", kinds=("view",)).where(
        F.col("product_name").isNotNull()).select("_late", F.col("product_name").alias("key"))
    hours = ops.keep_non_null(lines, L.line_wall_hour_text("line"), "key", ["_late"])
    parts = names.select(F.lit("products").alias("output"), "key", "_late").unionByName(
        hours.select(F.lit("hours").alias("output"), "key", "_late"))
    agg = parts.groupBy("output", "key").agg(F.count_if(~F.col("_late")).alias("on_time"),
                                             F.count_if("_late").alias("late"))
    return agg.select("output", "key", "on_time", "late",
                      (F.col("late") / (F.col("on_time") + F.col("late"))).alias("late_share"))


def _median(numbers: Column) -> Column:
    """The middle number of an array without nulls, or the mean of the middle two; null if it is empty."""
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return F.transform(F.array(F.array_sort(numbers)), middle)[0]


def traffic_anomalies(records: DataFrame, days: int = 7, factor: float = 5.0) -> DataFrame:
    """Hours with far more or fewer requests than the same hour on the days around.

    Returns one row per UTC clock hour from the first to the last with a request: hour_start,
    requests, expected (the median of the same hour on up to ``days`` days before and after),
    spread (the median distance from it) and anomaly: 'high' or 'low' if requests is more than
    ``factor`` spreads away, a spread being at least one request. An outage or an attack of
    a few days doesn't move the medians. Files landed twice count once.
    """
    timed = ops.parse_lines(ops.log_lines(dedupe_log_records(records)), keep=[]).where("event_time is not null")
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    seen = materialize(timed.groupBy(hour.alias("hour")).agg(F.count("*").alias("n")))
    span = seen.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last")).alias("hour")).join(seen, "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).alias("requests"))
    near = [24 * day for day in range(-days, days + 1) if day]
    others = hours.select(F.explode(F.array(*(F.col("hour") + h for h in near))).alias("hour"),
                          F.col("requests").alias("other")).groupBy("hour").agg(F.collect_list("other").alias("others"))
    judged = hours.join(others, "hour", "left").withColumn("expected", _median("others")).withColumn(
        "spread", _median(F.transform("others", lambda n: F.abs(n - F.col("expected")))))
    more, usual = F.col("requests") - F.col("expected"), factor * F.greatest("spread", F.lit(1.0))
    return judged.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "expected", "spread",
                         F.when(more > usual, "high").when(-more > usual, "low").alias("anomaly"))
