"""Column expressions over raw access-log text.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so log jobs stay inside whole-stage code generation and no row
passes through Python. Regular expressions are literals, compiled once per
task. All patterns run in DOTALL mode so ``.`` matches any character other
than the line break that splits records into lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache combined log format, matched from the start of a line; text after the
# user agent is allowed. Groups: client, ident, auth_user, ts_text, method,
# path, protocol, status, bytes, referer, user_agent.
COMBINED_LOG_PATTERN = (
    r'(?s)^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (HTTP/[^"]+)" '
    r'(\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'
)
COMBINED_FIELDS = ("client", "ident", "auth_user", "ts_text", "method", "path",
                   "protocol", "status", "bytes", "referer", "user_agent")

# The strict product-count rule, matched from the start of a line: an IPv4-like
# client, a bracketed time with a signed four-digit offset, a GET of
# /department/<tail> over HTTP/1?1, a numeric status and byte count, and a
# non-empty referer and user agent. Groups: client, ident, auth_user, ts_text,
# tail, status, bytes, referer, user_agent.
CATALOG_REQUEST_PATTERN = (
    r'(?s)^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "GET /department/(.+?) HTTP/1.1" '
    r'(\d{3}) (\d+) "([^"]+)" "([^"]+)"'
)
CATALOG_FIELDS = ("client", "ident", "auth_user", "ts_text", "tail", "status", "bytes",
                  "referer", "user_agent")

# Shop URL routes, matched in full: /department/D[/category/C[/product/P[/add_to_cart]]]
# with any number of trailing slashes. Groups: department, category, product, cart flag.
ROUTE_PATTERN = (
    r'(?s)^/department/(.+?)(?:/category/(.+?)(?:/product/(.+?)(/add_to_cart)?)?)?/*\z'
)

# One complete, well-formed UTF-8 character written as percent escapes
# (RFC 3629 byte ranges). Any '%' left after removing these is a bad escape
# or part of a byte sequence that is not UTF-8.
_HEX = "[0-9A-Fa-f]"
_CONT = "%[89ABab]" + _HEX
UTF8_ESCAPED_CHAR = (
    "%(?:[0-7]" + _HEX
    + "|[Cc][2-9A-Fa-f]" + _CONT
    + "|[Dd]" + _HEX + _CONT
    + "|[Ee]0%[ABab]" + _HEX + _CONT
    + "|[Ee][1-9A-Ca-cEeFf]" + _CONT + _CONT
    + "|[Ee][Dd]%[89]" + _HEX + _CONT
    + "|[Ff]0%[9ABab]" + _HEX + _CONT + _CONT
    + "|[Ff][1-3]" + _CONT + _CONT + _CONT
    + "|[Ff]4%[89]" + _HEX + _CONT + _CONT
    + ")"
)

# Request time as written in the log: dd/Mon/yyyy:HH:mm:ss +hhmm.
TS_TEXT_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
TS_TEXT_SHAPE = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_lines(value: Column | str) -> Column:
    """Array of the lines of a landed record.

    The record is split at every line break and one trailing empty piece is
    dropped, so ``'a\\nb\\n'`` gives ``['a', 'b']`` and ``''`` gives ``['']``.
    """
    v = col_(value)
    pieces = F.split(v, "\n", -1)
    return F.when(v.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def regex_groups(text: Column | str, pattern: str, n_groups: int) -> Column:
    """Array of the ``n_groups`` capture groups of ``pattern`` in ``text``.

    ``pattern`` must be anchored at the start and ``text`` must hold no line
    break (true of log lines). One regex pass rewrites a match into its groups
    joined by line breaks, behind a leading break that marks the match; the
    array is null when the pattern does not match. Groups that do not take
    part in the match come back as ''.
    """
    t = col_(text)
    replacement = "".join(f"\n${i}" for i in range(1, n_groups + 1)) + "\n"
    parts = F.split(F.regexp_replace(t, pattern, replacement), "\n", n_groups + 2)
    # Without a match there is one part. nullif computes its input once; a condition on it would run the regex again.
    return F.nullif(F.slice(parts, 2, n_groups), F.array().cast("array<string>"))


def _typed_fields(g: Column, names, status_at: int, bytes_at: int, dash_bytes: bool) -> list:
    fields = []
    for i, name in enumerate(names):
        part = g[i]
        if i == status_at:
            part = part.cast("int")
        elif i == bytes_at:
            part = (F.when(part != "-", part) if dash_bytes else part).try_cast("bigint")
        fields.append(part.alias(name))
    return fields


def combined_groups(line: Column | str) -> Column:
    """Array of the combined-log groups of a line (text), null if it does not parse."""
    return regex_groups(line, COMBINED_LOG_PATTERN, len(COMBINED_FIELDS))


def combined_fields(groups: Column) -> list:
    """Typed columns from :func:`combined_groups`: status int, bytes bigint
    (null for '-'), the rest text."""
    return _typed_fields(groups, COMBINED_FIELDS, 7, 8, True)


def parse_combined(line: Column | str) -> Column:
    """Struct of the combined-log fields of a line, null when it does not parse.

    Fields are the captured text, except ``status`` (int) and ``bytes``
    (bigint, null for '-'). Nothing is decoded or trimmed.
    """
    g = combined_groups(line)
    return F.when(g.isNotNull(), F.struct(*combined_fields(g)))


def catalog_groups(line: Column | str) -> Column:
    """Array of the strict catalog-request groups of a line, null if it fails the rule."""
    return regex_groups(line, CATALOG_REQUEST_PATTERN, len(CATALOG_FIELDS))


def catalog_fields(groups: Column) -> list:
    """Typed columns from :func:`catalog_groups`: status int, bytes bigint, the rest text."""
    return _typed_fields(groups, CATALOG_FIELDS, 5, 6, False)


def route_groups(path: Column | str) -> Column:
    """Array (department, category, product, cart) of a catalog path's route
    parts as text ('' when absent), null when the path is not a route."""
    return regex_groups(path, ROUTE_PATTERN, 4)


def route_fields(groups: Column) -> list:
    """Route columns from :func:`route_groups`: department, category and
    product (null when absent) and the boolean ``cart`` flag."""
    def part(i: int) -> Column:
        return F.when(groups[i] != "", groups[i])
    return [part(0).alias("department"), part(1).alias("category"),
            part(2).alias("product"), (groups[3] != "").alias("cart")]


def catalog_tail(line: Column | str) -> Column:
    """Undecoded catalog tail of a line under the strict rule, null if none."""
    return F.nullif(F.regexp_extract(col_(line), CATALOG_REQUEST_PATTERN, 5), F.lit(""))


def path_segments(tail: Column | str) -> Column:
    """The tail split at '/', trailing empty pieces dropped, inner ones kept."""
    trimmed = F.regexp_replace(col_(tail), "/+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "/", -1))


def is_decodable(text: Column | str) -> Column:
    """True when every '%' starts a well-formed UTF-8 percent escape."""
    leftover = F.regexp_replace(col_(text), UTF8_ESCAPED_CHAR, "")
    return ~leftover.contains("%")


def form_decode(text: Column | str) -> Column:
    """HTML-form decoding: '+' becomes a space, escapes become UTF-8 text.

    Null when the text is undecodable (a bad escape or bytes that are not
    UTF-8).
    """
    t = col_(text)
    return F.when(is_decodable(t), F.try_url_decode(t))


def percent_decode(text: Column | str) -> Column:
    """Percent decoding only: escapes become UTF-8 text and '+' stays '+'.

    Null when the text is undecodable.
    """
    t = col_(text)
    return F.when(is_decodable(t), F.try_url_decode(F.replace(t, F.lit("+"), F.lit("%2B"))))


def route_parts(path: Column | str) -> Column:
    """Struct (department, category, product, cart) of a catalog path.

    ``path`` is a request path starting '/department/'. The parts are the
    undecoded texts (null when absent) and ``cart`` is true for an
    add-to-cart request. The struct is null when the path is not a route.
    """
    g = route_groups(path)
    return F.when(g.isNotNull(), F.struct(*route_fields(g)))


def line_wall_hour(line: Column | str) -> Column:
    """Hour of day (int) read from a raw line the way the hour count reads it.

    The line needs a '[' whose first occurrence precedes its first ']', and
    the text between its first and second ':' must be two digits 00-23. The
    UTC offset is ignored. Null otherwise.
    """
    ln = col_(line)
    open_at = F.instr(ln, "[")
    close_at = F.instr(ln, "]")
    text = _between_first_colons(ln)
    ok = (open_at > 0) & (close_at > open_at) & text.rlike("^([01][0-9]|2[0-3])$")
    return F.when(ok, text.cast("int"))


def line_wall_hour_text(line: Column | str) -> Column:
    """The two-digit hour text of :func:`line_wall_hour` (for example '07')."""
    ln = col_(line)
    return F.when(line_wall_hour(ln).isNotNull(), _between_first_colons(ln))


def _between_first_colons(text: Column) -> Column:
    """Text between the first and second ':' (to the end if there is one ':').

    A text without ':' comes back whole, which can never be a two-digit hour
    next to a bracket."""
    return F.substring_index(F.substring_index(text, ":", 2), ":", -1)


def event_time(ts_text: Column | str) -> Column:
    """Instant of a dd/Mon/yyyy:HH:mm:ss +hhmm text (wall clock minus offset).

    Null when the text is not a valid time of that shape.
    """
    t = col_(ts_text)
    return F.when(t.rlike(TS_TEXT_SHAPE), F.try_to_timestamp(t, F.lit(TS_TEXT_FORMAT)))


def wall_date(ts_text: Column | str) -> Column:
    """Calendar date of the wall clock of a valid request time, offset ignored."""
    t = col_(ts_text)
    return F.when(event_time(t).isNotNull(),
                  F.try_to_date(F.substring(t, 1, 11), "dd/MMM/yyyy"))


def wall_hour(ts_text: Column | str) -> Column:
    """Wall-clock hour (int) of a valid request time, offset ignored."""
    t = col_(ts_text)
    return F.when(event_time(t).isNotNull(), F.substring(t, 13, 2).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def utc_minute(ts: Column | str) -> Column:
    """Start of the UTC clock minute holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / 60) * 60)


def ntz_as_utc(ts_ntz: Column | str) -> Column:
    """A timestamp without zone read as UTC, as an instant."""
    return F.to_timestamp(F.concat(F.date_format(col_(ts_ntz), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                                   F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX")
