"""Log-line jobs: splitting records into lines, parsing, quarantining and
classifying catalog requests.

Inputs are landed log records ``(spool_file, line_no, arrived_at, value)``; a
record can hold several lines. Outputs are lazy DataFrames, so callers that
need one column get a plan that scans only that column.
"""

from __future__ import annotations

import hashlib

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import logs as L


def union_records(*record_sets: DataFrame) -> DataFrame:
    """Several landed file sets as one bag of records (UNION ALL by name)."""
    if not record_sets:
        raise ValueError("at least one record set is needed")
    return reduce(lambda a, b: a.unionByName(b), record_sets)


def log_lines(records: DataFrame, *keep: str) -> DataFrame:
    """One row per line of the records: ``keep`` columns plus ``line``.

    A record is split at line breaks with one trailing empty piece dropped;
    nothing is trimmed, decoded or deduplicated.
    """
    return records.select(*keep, F.explode(L.record_lines("value")).alias("line"))


def read_log_lines(*record_sets: DataFrame) -> DataFrame:
    """Lines of one or more landed file sets: spool_file, line_no, line."""
    return log_lines(union_records(*record_sets), "spool_file", "line_no")


def _keep_matches(df: DataFrame, groups, to_fields, keep: list[str]) -> DataFrame:
    """Rows whose regex ``groups`` array is non-null, as ``keep`` plus the
    typed columns ``to_fields(groups)``.

    The array is computed once in a projection; exploding a one-element
    array, or null for a non-match, then drops non-matches, so the regex is
    never re-run by a pushed-down filter.
    """
    staged = df.select(*keep, groups.alias("_g"))
    g = F.col("_g")
    one = staged.select(*keep, F.explode(F.when(g.isNotNull(), F.array(g))).alias("_g"))
    return one.select(*keep, *to_fields(F.col("_g")))


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed combined-log fields of the lines that parse; others are dropped.

    Adds ``event_time``, the UTC instant of ``ts_text`` (null when it is not a
    valid time).
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != "line"]
    parsed = _keep_matches(lines, L.combined_groups("line"), L.combined_fields, keep)
    cols = keep + ["client", "ident", "auth_user", "ts_text"]
    rest = ["method", "path", "protocol", "status", "bytes", "referer", "user_agent"]
    # The time parse sits behind a one-element explode so that later filters
    # on event_time do not re-run it.
    staged = parsed.select(*cols, L.event_time("ts_text").alias("event_time"), *rest)
    return staged.select(*cols, F.explode(F.array("event_time")).alias("event_time"), *rest)


def parse_access_log(records: DataFrame) -> DataFrame:
    """The typed request table: one row per line in combined log format."""
    return parse_lines(log_lines(records, "spool_file", "line_no"), ["spool_file", "line_no"])


def quarantine_malformed_lines(records: DataFrame) -> DataFrame:
    """Lines that are not in combined log format, with a reason.

    ``reason`` is 'empty' for an empty or blank line, otherwise 'unparsed'.
    With :func:`parse_access_log` this partitions every line exactly once.
    """
    lines = log_lines(records, "spool_file", "line_no")
    bad = lines.where(~F.col("line").rlike(L.COMBINED_LOG_PATTERN))
    return bad.select("spool_file", "line_no", "line",
                      F.when(F.col("line").rlike(r"^\s*$"), "empty")
                      .otherwise("unparsed").alias("reason"))


def catalog_requests(records: DataFrame) -> DataFrame:
    """Lines that pass the strict product-count rule, with the undecoded tail."""
    lines = log_lines(records, "spool_file", "line_no")
    req = _keep_matches(lines, L.catalog_groups("line"), L.catalog_fields,
                        ["spool_file", "line_no"])
    return req.select("spool_file", "line_no", "client", "ts_text", "tail", "status", "bytes")


def keep_non_null(df: DataFrame, expr, name: str, keep) -> DataFrame:
    """``keep`` columns plus ``name`` = ``expr``, for rows where it is not null.

    The value is computed once in a projection and passed through a
    zero-or-one element explode. Catalyst cannot push a later filter on
    ``name`` below that generator, so an expensive expression (a regex, a
    URL decode) is never copied into a pushed-down filter and re-run.
    """
    keep = list(keep)
    staged = df.select(*keep, expr.alias(name))
    c = F.col(name)
    return staged.select(*keep, F.explode(F.when(c.isNotNull(), F.array(c))).alias(name))


def catalog_tails(lines: DataFrame, *keep: str, fields: Sequence[str] = ()) -> DataFrame:
    """Lines with a catalog tail under the strict rule: ``keep``, then ``fields`` (text
    fields of the same match, such as client), then ``tail``."""
    if not fields:
        return keep_non_null(lines, L.catalog_tail("line"), "tail", keep)
    return _keep_matches(lines, L.catalog_groups("line"),
                         lambda g: [g[L.CATALOG_FIELDS.index(f)].alias(f) for f in (*fields, "tail")], list(keep))


def compat_catalog_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Catalog lines classified the way the product count does it.

    Adds ``tail``, ``segments`` and ``kind``: 'view' for a tail of exactly five
    segments, 'cart' for six ending in 'add_to_cart', else 'other'. The raw
    product segment is ``product_raw``; decoding is left to the caller.
    Lines without a catalog tail are dropped.
    """
    tailed = catalog_tails(lines, *keep)
    segs = keep_non_null(tailed, L.path_segments("tail"), "segments", list(keep) + ["tail"])
    return segs.select(
        *keep, "tail", "segments",
        F.when(F.size("segments") == 5, "view")
        .when((F.size("segments") == 6) & (F.get("segments", 5) == "add_to_cart"), "cart")
        .otherwise("other").alias("kind"),
        F.get("segments", 4).alias("product_raw"))


def compat_product_names(lines: DataFrame, *keep: str, kinds=("view", "cart")) -> DataFrame:
    """Compat views and cart adds with the form-decoded product name.

    Rows: ``keep`` columns, ``kind`` ('view' or 'cart'), ``product_raw`` and
    ``product_name`` (null when the segment is undecodable).
    """
    cat = compat_catalog_lines(lines, *keep).where(F.col("kind").isin(*kinds))
    staged = cat.select(*keep, "kind", "product_raw",
                        L.form_decode("product_raw").alias("product_name"))
    # A one-element explode keeps later filters on the name from re-running
    # the decode.
    return staged.select(*keep, "kind", "product_raw",
                         F.explode(F.array("product_name")).alias("product_name"))


def catalog_routes(lines: DataFrame, *keep: str, fields: Sequence[str] = ()) -> DataFrame:
    """Catalog lines whose '/department/' + tail is a shop route.

    Adds ``fields`` of the line (see :func:`catalog_tails`), the undecoded route parts
    ``department``, ``category``, ``product`` and the ``cart`` flag. Lines without a catalog tail or whose tail is not
    a route are dropped.
    """
    tailed = catalog_tails(lines, *keep, fields=fields)
    return _keep_matches(tailed, L.route_groups(F.concat(F.lit("/department/"), "tail")),
                         L.route_fields, [*keep, *fields, "tail"])


def routed_product_lines(lines: DataFrame, *keep: str, fields: Sequence[str] = ()) -> DataFrame:
    """Route-form product lines with percent-decoded names ('+' kept).

    Rows: ``keep`` columns, ``fields`` of the line, ``cart`` flag and ``product_name``; lines whose
    product part is undecodable are dropped.
    """
    r = catalog_routes(lines, *keep, fields=fields).where(F.col("product").isNotNull())
    return keep_non_null(r, L.percent_decode("product"), "product_name", [*keep, *fields, "cart"])


def keyed_digest(secret: str, value) -> F.Column:
    """HMAC-SHA-256 of a text column in hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def anonymise_access_log(records: DataFrame, secret: str) -> DataFrame:
    """Parsed lines with aliases for visitors: spool_file, line_no, client, ident,
    auth_user and rest (the line from its time to its user agent, unchanged).

    Equal values of a column get equal aliases, which depend on ``secret``. Clients of
    digits and dots get such aliases, as the product counts read only these; '-' stays.
    """
    if not secret:
        raise ValueError("aliases need a secret")

    def alias(g, i: int, name: str):
        digest = keyed_digest(f"{name}:{secret}", g[i])
        numbers = F.concat_ws(".", *(F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10) for k in range(4)))
        text = F.concat(F.lit(f"{name}-"), F.substring(digest, 1, 32))
        if name == "client":
            text = F.when(g[i].rlike(r"^[0-9.]+\z"), numbers).otherwise(text)
        return F.when(g[i] == "-", "-").otherwise(text).alias(name)

    def fields(g) -> list:
        rest = F.concat(F.lit("["), g[3], F.lit('] "'), F.concat_ws(" ", g[4], g[5], g[6]), F.lit('" '),
                        g[7], F.lit(" "), g[8], F.lit(' "'), g[9], F.lit('" "'), g[10], F.lit('"'))
        return [alias(g, 0, "client"), alias(g, 1, "ident"), alias(g, 2, "auth_user"), rest.alias("rest")]
    keep = ["spool_file", "line_no"]
    return _keep_matches(log_lines(records, *keep), L.combined_groups("line"), fields, keep)
