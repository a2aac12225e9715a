"""Plain SQL statements of what several jobs return, for DuckDB.

Each constant is a second, independent implementation of one job, written
as a direct relational statement over the raw tables (registered as views
under their table names). The tests run both and compare the results; the
SQL favours the obvious formulation (raw joins, full regex per line) over
the scalable one the Spark jobs use.
"""

from __future__ import annotations

from shoplens.functions.logs import UTF8_ESCAPED_CHAR

_COMBINED = (r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (HTTP/[^"]+)" '
             r'(\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
_CATALOG = (r'^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "GET /department/(.+?) HTTP/1.1" '
            r'(\d{3}) (\d+) "([^"]+)" "([^"]+)"')
_ROUTE = r'^/department/(.+?)(?:/category/(.+?)(?:/product/(.+?)(/add_to_cart)?)?)?/*$'

_LINES = f"""
lines AS (
  SELECT spool_file, line_no,
         unnest(string_split(CASE WHEN ends_with(value, chr(10))
                                  THEN value[1:length(value) - 1] ELSE value END,
                             chr(10))) AS line
  FROM access_log
)"""

_PARSED = f"""
parsed AS (
  SELECT spool_file, line_no,
         regexp_extract(line, '{_COMBINED}',
           ['client','ident','auth_user','ts_text','method','path','protocol',
            'status','bytes','referer','user_agent']) AS p
  FROM lines
  WHERE regexp_matches(line, '{_COMBINED}')
),
requests AS (
  SELECT spool_file, line_no, p.client, p.ident, p.auth_user, p.ts_text,
         CASE WHEN regexp_matches(p.ts_text, '^\\d{{2}}/[A-Za-z]{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}$')
              THEN try_strptime(p.ts_text, '%d/%b/%Y:%H:%M:%S %z') END AS event_time,
         p.method, p.path, p.protocol, CAST(p.status AS INTEGER) AS status,
         CASE WHEN p.bytes = '-' THEN NULL ELSE TRY_CAST(p.bytes AS BIGINT) END AS bytes,
         p.referer, p.user_agent
  FROM parsed
)"""

_TAILS = f"""
tails AS (
  SELECT line, regexp_extract(line, '{_CATALOG}', 5) AS tail,
         regexp_extract(line, '{_CATALOG}', 1) AS client,
         regexp_extract(line, '{_CATALOG}', 4) AS ts_text
  FROM lines
  WHERE regexp_matches(line, '{_CATALOG}')
)"""


def _form_decode(x: str) -> str:
    return (f"CASE WHEN strpos(regexp_replace({x}, '{UTF8_ESCAPED_CHAR}', '', 'g'), '%') = 0 "
            f"THEN url_decode(replace({x}, '+', ' ')) END")


def _percent_decode(x: str) -> str:
    return (f"CASE WHEN strpos(regexp_replace({x}, '{UTF8_ESCAPED_CHAR}', '', 'g'), '%') = 0 "
            f"THEN url_decode({x}) END")


_COMPAT = f"""
segs AS (
  SELECT string_split(regexp_replace(tail, '/+$', ''), '/') AS s FROM tails
),
compat AS (
  SELECT CASE WHEN len(s) = 5 THEN 'view'
              WHEN len(s) = 6 AND s[6] = 'add_to_cart' THEN 'cart' END AS kind,
         {_form_decode('s[5]')} AS product_name
  FROM segs
)"""

_ROUTES = f"""
routes AS (
  SELECT client, ts_text, regexp_extract('/department/' || tail, '{_ROUTE}',
                        ['department','category','product','cart']) AS r
  FROM tails
  WHERE regexp_matches('/department/' || tail, '{_ROUTE}')
)"""

READ_LOG_LINES = f"WITH {_LINES} SELECT spool_file, line_no, line FROM lines"

PARSE_ACCESS_LOG = f"WITH {_LINES}, {_PARSED} SELECT * FROM requests"

REQUEST_LINE_COUNTS = f"""
WITH {_LINES}, {_PARSED}
SELECT method || ' ' || path || ' ' || protocol AS request, count(*) AS hits
FROM requests GROUP BY 1
"""

CATALOG_PATH_COUNTS = f"""
WITH {_LINES}, {_TAILS}
SELECT tail, count(*) AS hits FROM tails GROUP BY tail
"""

TOP_BROWSED_PRODUCTS = f"""
WITH {_LINES}, {_TAILS}, {_COMPAT}
SELECT product_name, count(*) AS product_count
FROM compat WHERE kind = 'view' AND product_name IS NOT NULL
GROUP BY product_name
ORDER BY product_count DESC NULLS FIRST, product_name ASC
LIMIT 10
"""

PRODUCT_VIEW_COUNTS = f"""
WITH {_LINES}, {_TAILS}, {_COMPAT}
SELECT product_name, count(*) AS product_count
FROM compat WHERE kind = 'view' AND product_name IS NOT NULL
GROUP BY product_name
"""

HOURLY_REQUEST_COUNTS = f"""
WITH {_LINES},
hours AS (
  SELECT split_part(line, ':', 2) AS hh FROM lines
  WHERE strpos(line, '[') > 0 AND strpos(line, ']') > strpos(line, '[')
)
SELECT CAST(hh AS INTEGER) AS hour, count(*) AS amount FROM hours
WHERE regexp_matches(hh, '^([01][0-9]|2[0-3])$')
GROUP BY 1
"""

PRODUCT_INTERACTION_COUNTS = f"""
WITH {_LINES}, {_TAILS}, {_COMPAT}
SELECT product_name, count(*) FILTER (WHERE kind = 'view') AS views,
       count(*) FILTER (WHERE kind = 'cart') AS cart_adds, count(*) AS product_count
FROM compat WHERE kind IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_name
"""

PRODUCT_VIEW_COUNTS_ROUTED = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
named AS (
  SELECT {_percent_decode('r.product')} AS product_name
  FROM routes WHERE r.product <> '' AND r.cart = ''
)
SELECT product_name, count(*) AS views FROM named
WHERE product_name IS NOT NULL GROUP BY product_name
"""

TOP_BROWSING_HOURS = f"""
WITH {_LINES},
hours AS (
  SELECT split_part(line, ':', 2) AS hh FROM lines
  WHERE strpos(line, '[') > 0 AND strpos(line, ']') > strpos(line, '[')
)
SELECT CAST(hh AS INTEGER) AS hour, count(*) AS amount FROM hours
WHERE regexp_matches(hh, '^([01][0-9]|2[0-3])$')
GROUP BY 1 ORDER BY amount DESC, hour ASC LIMIT 10
"""

TRAFFIC_BY_DATE_HOUR = f"""
WITH {_LINES}, {_PARSED}
SELECT CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE) AS wall_date,
       CAST(substr(ts_text, 13, 2) AS INTEGER) AS hour,
       count(*) AS requests, count(DISTINCT client) AS clients
FROM requests WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

USER_AGENT_COUNTS = f"""
WITH {_LINES}, {_PARSED}
SELECT user_agent, count(*) AS requests, count(DISTINCT client) AS clients
FROM requests GROUP BY 1
"""

NOT_FOUND_PATHS = f"""
WITH {_LINES}, {_PARSED}
SELECT path, count(*) AS hits, count(DISTINCT client) AS clients
FROM requests WHERE status = 404 GROUP BY 1
"""

_SOLD = """
done AS (SELECT order_id, count(*) AS copies FROM shop_orders
         WHERE order_status = 'COMPLETE' OR order_status = 'CLOSED' GROUP BY order_id),
sold AS (SELECT order_item_product_id AS product_id, sum(copies) AS lines,
                sum(copies * order_item_quantity) AS units,
                sum(copies * CAST(order_item_subtotal AS DOUBLE)) AS revenue
         FROM order_items JOIN done ON order_item_order_id = order_id GROUP BY 1)"""

UNITS_SOLD_BY_PRODUCT = f"""
WITH {_SOLD}
SELECT product_name, CAST(sum(units) AS BIGINT) AS orders
FROM sold JOIN products USING (product_id) GROUP BY product_name
"""

TOP_SELLING_PRODUCTS = UNITS_SOLD_BY_PRODUCT + """
ORDER BY orders DESC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 10
"""

REVENUE_BY_PRODUCT = f"""
WITH {_SOLD}
SELECT product_name, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(units) AS BIGINT) AS units,
       sum(revenue) AS revenue
FROM sold JOIN products USING (product_id) GROUP BY product_name
"""

DAILY_SALES = """
WITH f AS (SELECT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
pairs AS (
  SELECT f.order_date, oi.order_item_quantity AS q, CAST(oi.order_item_subtotal AS DOUBLE) AS s
  FROM f JOIN order_items oi ON oi.order_item_order_id = f.order_id
)
SELECT d.order_date, d.orders, coalesce(x.lines, 0) AS lines, x.units, x.revenue
FROM (SELECT order_date, count(DISTINCT order_id) AS orders FROM f GROUP BY 1) d
LEFT JOIN (SELECT order_date, count(*) AS lines, CAST(sum(q) AS BIGINT) AS units,
                  sum(s) AS revenue FROM pairs GROUP BY 1) x
  ON x.order_date IS NOT DISTINCT FROM d.order_date
"""

ORDER_STATUS_SUMMARY = """
WITH o AS (
  SELECT order_status, count(*) AS order_rows, count(DISTINCT order_id) AS orders
  FROM shop_orders GROUP BY 1
),
pairs AS (
  SELECT s.order_status, count(*) AS lines, CAST(sum(oi.order_item_quantity) AS BIGINT) AS units
  FROM shop_orders s JOIN order_items oi ON oi.order_item_order_id = s.order_id GROUP BY 1
)
SELECT o.order_status, o.order_rows, o.orders, coalesce(pairs.lines, 0) AS lines, pairs.units
FROM o LEFT JOIN pairs ON pairs.order_status IS NOT DISTINCT FROM o.order_status
"""

CUSTOMER_ORDER_SUMMARY = """
WITH c AS (
  SELECT order_customer_id, count(DISTINCT order_id) AS orders,
         count(DISTINCT order_id) FILTER (WHERE order_status IN ('COMPLETE', 'CLOSED')) AS fulfilled,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM shop_orders GROUP BY 1
),
u AS (
  SELECT s.order_customer_id, CAST(sum(oi.order_item_quantity) AS BIGINT) AS units,
         sum(CAST(oi.order_item_subtotal AS DOUBLE)) AS revenue
  FROM shop_orders s JOIN order_items oi ON oi.order_item_order_id = s.order_id
  WHERE s.order_status IN ('COMPLETE', 'CLOSED') GROUP BY 1
)
SELECT c.order_customer_id, c.orders, c.fulfilled, u.units, u.revenue, c.first_order, c.last_order
FROM c LEFT JOIN u ON u.order_customer_id IS NOT DISTINCT FROM c.order_customer_id
"""

CATALOG_HIERARCHY = """
SELECT DISTINCT p.product_id, p.product_name, p.product_category_id AS category_id,
       c.category_name, c.category_department_id AS department_id, d.department_name
FROM products p
LEFT JOIN categories c ON c.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
"""

ORPHAN_ORDER_ITEMS = """
SELECT oi.order_item_id, oi.order_item_order_id, oi.order_item_product_id,
       CASE WHEN o_missing AND p_missing THEN 'no_order_no_product'
            WHEN o_missing THEN 'no_order' ELSE 'no_product' END AS reason
FROM (
  SELECT *, order_item_order_id IS NULL
            OR order_item_order_id NOT IN (SELECT order_id FROM shop_orders) AS o_missing,
            order_item_product_id IS NULL
            OR order_item_product_id NOT IN (SELECT product_id FROM products) AS p_missing
  FROM order_items
) oi
WHERE o_missing OR p_missing
"""

DUPLICATE_ORDER_ITEMS = """
SELECT order_item_id, count(*) AS copies FROM order_items GROUP BY 1 HAVING count(*) > 1
"""

PRODUCT_NAME_CONFLICTS = """
SELECT product_name, count(DISTINCT product_id) AS ids,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) > 1
"""

ITEM_PRICE_MISMATCHES = """
SELECT DISTINCT order_item_id, order_item_quantity AS quantity, order_item_product_price AS price,
       order_item_subtotal AS subtotal,
       CAST(order_item_quantity AS DOUBLE) * CAST(order_item_product_price AS DOUBLE) AS expected,
       CAST(order_item_subtotal AS DOUBLE)
         - CAST(order_item_quantity AS DOUBLE) * CAST(order_item_product_price AS DOUBLE) AS difference
FROM order_items
WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
  AND order_item_subtotal IS NOT NULL
  AND abs(CAST(order_item_subtotal AS DOUBLE)
          - CAST(order_item_quantity AS DOUBLE) * CAST(order_item_product_price AS DOUBLE)) > 0.01
"""

CATALOG_REQUESTS = f"""
WITH {_LINES}
SELECT spool_file, line_no, p.client, p.ts_text, p.tail, CAST(p.status AS INTEGER) AS status,
       TRY_CAST(p.bytes AS BIGINT) AS bytes
FROM (SELECT spool_file, line_no,
             regexp_extract(line, '{_CATALOG}', ['client','ident','auth_user','ts_text','tail',
                                                 'status','bytes','referer','user_agent']) AS p
      FROM lines WHERE regexp_matches(line, '{_CATALOG}'))
"""

QUARANTINE_MALFORMED_LINES = f"""
WITH {_LINES}
SELECT spool_file, line_no, line,
       CASE WHEN regexp_matches(line, '^\\s*$') THEN 'empty' ELSE 'unparsed' END AS reason
FROM lines WHERE NOT regexp_matches(line, '{_COMBINED}')
"""

DEPARTMENT_CATEGORY_VIEWS = f"""
WITH {_LINES}, {_TAILS},
s AS (SELECT string_split(regexp_replace(tail, '/+$', ''), '/') AS s FROM tails),
d AS (SELECT {_form_decode('s[1]')} AS department, {_form_decode('s[3]')} AS category,
             {_form_decode('s[5]')} AS product_name FROM s WHERE len(s) = 5)
SELECT department, category, product_name, count(*) AS views FROM d
WHERE department IS NOT NULL AND category IS NOT NULL AND product_name IS NOT NULL
GROUP BY 1, 2, 3
"""

UNIQUE_VISITORS_BY_PRODUCT = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
named AS (
  SELECT client, {_percent_decode('r.product')} AS product_name
  FROM routes WHERE r.product <> '' AND r.cart = ''
)
SELECT product_name, count(*) AS views, count(DISTINCT client) AS visitors FROM named
WHERE product_name IS NOT NULL GROUP BY product_name
"""

DEPARTMENT_TRAFFIC_ROLLUP = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
dec AS (
  SELECT {_percent_decode('r.department')} AS department,
         CASE WHEN r.category <> '' THEN {_percent_decode('r.category')} END AS category,
         r.category = '' AS no_category
  FROM routes
),
ok AS (SELECT * FROM dec WHERE department IS NOT NULL AND (no_category OR category IS NOT NULL))
SELECT 'category' AS level, department, category, count(*) AS hits FROM ok
WHERE category IS NOT NULL GROUP BY department, category
UNION ALL
SELECT 'department', department, NULL, count(*) FROM ok GROUP BY department
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM ok
"""

HOUR_OF_DAY_BY_DEPARTMENT = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
d AS (SELECT {_percent_decode('r.department')} AS department, split_part(ts_text, ':', 2) AS hh
      FROM routes)
SELECT department, CAST(hh AS INTEGER) AS hour, count(*) AS hits FROM d
WHERE department IS NOT NULL AND regexp_matches(hh, '^([01][0-9]|2[0-3])$')
GROUP BY 1, 2
"""

STATUS_CODE_COUNTS_BY_HOUR = f"""
WITH {_LINES}, {_PARSED},
h AS (SELECT regexp_extract(ts_text, '^[^:]*:(\\d\\d)', 1) AS hh, status FROM requests),
c AS (SELECT CAST(hh AS INTEGER) AS hour, status, count(*) AS requests FROM h
      WHERE regexp_matches(hh, '^([01][0-9]|2[0-3])$') GROUP BY 1, 2)
SELECT hour, status, requests, requests / sum(requests) OVER (PARTITION BY hour) AS share FROM c
"""

_KIND = f"""
CASE WHEN starts_with(path, '/department/') THEN
       CASE WHEN NOT regexp_matches(path, '{_ROUTE}') THEN 'catalog_other'
            WHEN regexp_extract(path, '{_ROUTE}', 4) <> '' THEN 'cart'
            WHEN regexp_extract(path, '{_ROUTE}', 3) <> '' THEN 'product'
            WHEN regexp_extract(path, '{_ROUTE}', 2) <> '' THEN 'category'
            ELSE 'department' END
     WHEN starts_with(path, '/search') THEN 'search'
     WHEN starts_with(path, '/static/') THEN 'static'
     ELSE 'site' END"""

BYTES_BY_PAGE_KIND = f"""
WITH {_LINES}, {_PARSED}
SELECT {_KIND} AS kind, count(*) AS requests, count(bytes) AS bytes_known,
       sum(bytes) AS total_bytes, sum(bytes) / count(bytes) AS avg_bytes
FROM requests GROUP BY 1
"""

DAILY_UNIQUE_CLIENTS = f"""
WITH {_LINES}, {_PARSED}
SELECT CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE) AS wall_date,
       count(*) AS requests, count(DISTINCT client) AS clients
FROM requests WHERE event_time IS NOT NULL GROUP BY 1
"""

REFERER_HOST_COUNTS = f"""
WITH {_LINES}, {_PARSED}
SELECT CASE WHEN regexp_matches(referer, '^https?://')
            THEN regexp_extract(referer, '^https?://([^/?]*)', 1) END AS referer_host,
       count(*) AS requests
FROM requests GROUP BY 1
"""

CLIENT_REQUEST_COUNTS = f"""
WITH {_LINES}, {_PARSED}
SELECT client, count(*) AS requests, count(DISTINCT path) AS paths,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM requests GROUP BY 1
"""

HEAVY_CLIENTS = f"""
WITH {_LINES}, {_PARSED},
m AS (SELECT client, date_trunc('minute', event_time) AS minute, count(*) AS n
      FROM requests WHERE event_time IS NOT NULL GROUP BY 1, 2),
c AS (SELECT client, max(n) AS peak, sum(n) AS total FROM m GROUP BY 1)
SELECT c.client, min(m.minute) AS peak_minute, c.peak AS peak_requests, c.total AS total_requests
FROM c JOIN m ON m.client = c.client AND m.n = c.peak
WHERE c.peak > 60 GROUP BY c.client, c.peak, c.total
"""

SEARCH_TERM_COUNTS = f"""
WITH {_LINES}, {_PARSED},
q AS (SELECT client, substr(path, 9) AS q FROM requests WHERE starts_with(path, '/search?')),
t AS (SELECT client, {_form_decode("regexp_extract(q, '(?:^|&)q=([^&]*)', 1)")} AS term
      FROM q WHERE regexp_matches(q, '(^|&)q='))
SELECT term, count(*) AS requests, count(DISTINCT client) AS clients FROM t
WHERE term IS NOT NULL GROUP BY 1
"""

NAVIGATION_TRANSITIONS = f"""
WITH {_LINES}, {_PARSED}
SELECT substr(referer, length('http://shop.example.test') + 1) AS from_path, path AS to_path,
       count(*) AS moves
FROM requests WHERE starts_with(referer, 'http://shop.example.test/') GROUP BY 1, 2
"""

_SALES_HIERARCHY = f"""
{_SOLD},
f AS (SELECT product_name, product_category_id AS cid, units AS q, revenue AS s
      FROM sold JOIN products USING (product_id)),
h AS (SELECT d.department_name, c.category_name, f.product_name, q, s FROM f
      LEFT JOIN categories c ON c.category_id = f.cid
      LEFT JOIN departments d ON d.department_id = c.category_department_id)"""

SALES_BY_CATEGORY_ROLLUP = f"""
WITH {_SALES_HIERARCHY}
SELECT 'category' AS level, department_name, category_name, CAST(sum(q) AS BIGINT) AS units,
       sum(s) AS revenue FROM h GROUP BY department_name, category_name
UNION ALL
SELECT 'department', department_name, NULL, CAST(sum(q) AS BIGINT), sum(s) FROM h
GROUP BY department_name
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(q) AS BIGINT), sum(s) FROM h
"""

TOP_PRODUCTS_PER_DEPARTMENT = f"""
WITH {_SALES_HIERARCHY},
g AS (SELECT department_name, product_name, CAST(sum(q) AS BIGINT) AS units FROM h
      WHERE department_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department_name
                                   ORDER BY units DESC NULLS FIRST, product_name ASC NULLS FIRST)
                AS rank FROM g)
SELECT department_name, rank, product_name, units FROM r WHERE rank <= 3
"""

PRODUCT_FUNNEL = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
v AS (SELECT {_percent_decode('r.product')} AS name, r.cart <> '' AS cart FROM routes
      WHERE r.product <> ''),
vv AS (SELECT name, count(*) FILTER (WHERE NOT cart) AS views,
              count(*) FILTER (WHERE cart) AS carts FROM v WHERE name IS NOT NULL GROUP BY 1),
u AS (SELECT * FROM ({UNITS_SOLD_BY_PRODUCT}) WHERE product_name IS NOT NULL)
SELECT coalesce(vv.name, u.product_name) AS product_name, coalesce(views, 0) AS views,
       coalesce(carts, 0) AS cart_adds, u.orders AS units,
       CASE WHEN coalesce(views, 0) > 0 THEN coalesce(carts, 0) / coalesce(views, 0) END AS cart_rate,
       CASE WHEN coalesce(carts, 0) > 0 THEN u.orders / coalesce(carts, 0) END AS unit_rate
FROM vv FULL OUTER JOIN u ON vv.name = u.product_name
"""

VIEWS_WITHOUT_CATALOG_MATCH = f"""
SELECT * FROM ({PRODUCT_VIEW_COUNTS_ROUTED}) v
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = v.product_name)
"""

SALES_BROWSE_ANOMALIES = f"""
WITH s AS (SELECT product_name, orders, row_number() OVER (
             ORDER BY orders DESC NULLS FIRST, product_name ASC NULLS FIRST) AS rank
           FROM ({TOP_SELLING_PRODUCTS})),
b AS (SELECT product_name, product_count, row_number() OVER (
        ORDER BY product_count DESC, product_name ASC) AS rank
      FROM ({TOP_BROWSED_PRODUCTS}))
SELECT product_name, 'sold_only' AS side, rank, orders AS amount FROM s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.product_name = s.product_name)
UNION ALL
SELECT product_name, 'browsed_only', rank, product_count FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.product_name = b.product_name)
"""

VALIDATE_RETAIL_TABLES = """
SELECT 'departments' AS table_name, count(*) AS rows, count(DISTINCT department_id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS repeated_rows,
       0 AS dangling, 0 AS null_refs FROM departments
UNION ALL
SELECT 'categories', count(*), count(DISTINCT category_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)),
       count(*) FILTER (WHERE category_department_id IS NOT NULL AND category_department_id
                        NOT IN (SELECT department_id FROM departments)),
       count(*) FILTER (WHERE category_department_id IS NULL) FROM categories
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       count(*) FILTER (WHERE product_category_id IS NOT NULL AND product_category_id
                        NOT IN (SELECT category_id FROM categories)),
       count(*) FILTER (WHERE product_category_id IS NULL) FROM products
UNION ALL
SELECT 'shop_orders', count(*), count(DISTINCT order_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)), 0, 0 FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), count(DISTINCT order_item_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       count(*) FILTER (WHERE order_item_order_id IS NULL
                        OR order_item_order_id NOT IN (SELECT order_id FROM shop_orders)
                        OR order_item_product_id IS NULL
                        OR order_item_product_id NOT IN (SELECT product_id FROM products)),
       count(*) FILTER (WHERE order_item_order_id IS NULL OR order_item_product_id IS NULL)
FROM order_items
"""

VALIDATE_SPOOL_FILES = f"""
WITH {_LINES}, {_PARSED},
r AS (SELECT spool_file, count(*) AS records, count(DISTINCT line_no) AS distinct_records,
             min(arrived_at) AS arrived_at FROM access_log GROUP BY 1),
l AS (SELECT spool_file, count(*) AS lines FROM lines GROUP BY 1),
p AS (SELECT spool_file, count(*) AS parsed, min(event_time) AS first_time,
             max(event_time) AS last_time FROM requests GROUP BY 1)
SELECT r.spool_file, records, distinct_records, l.lines, coalesce(p.parsed, 0) AS parsed,
       l.lines - coalesce(p.parsed, 0) AS malformed, first_time, last_time, arrived_at,
       CASE WHEN l.lines - coalesce(p.parsed, 0) = 0 AND records = distinct_records
            THEN 'ok' ELSE 'flagged' END AS status
FROM r JOIN l USING (spool_file) LEFT JOIN p USING (spool_file)
"""

LATE_LOG_FILES = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT spool_file, max(event_time) AS last_time FROM requests
      WHERE event_time IS NOT NULL GROUP BY 1),
a AS (SELECT spool_file, CAST(min(arrived_at) AS TIMESTAMPTZ) AS arrived_at FROM access_log
      GROUP BY 1)
SELECT t.spool_file, last_time, arrived_at,
       (epoch(arrived_at) - epoch(last_time)) / 3600.0 AS delay_hours
FROM t JOIN a USING (spool_file)
WHERE epoch(arrived_at) - epoch(last_time) > 24 * 3600
"""

_HOUR_TEXT = f"""
hour_text AS (
  SELECT split_part(line, ':', 2) AS hh FROM lines
  WHERE strpos(line, '[') > 0 AND strpos(line, ']') > strpos(line, '[')
    AND regexp_matches(split_part(line, ':', 2), '^([01][0-9]|2[0-3])$')
)"""

ANALYZE_ACCESS_LOGS = f"""
WITH {_LINES}, {_TAILS}, {_COMPAT}, {_HOUR_TEXT}
SELECT 'products' AS output, product_name AS key, count(*) AS n
FROM compat WHERE kind = 'view' AND product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'hours', hh, count(*) FROM hour_text GROUP BY hh
"""

REFRESH_BROWSING_TABLE = f"""
SELECT product_name, CAST(product_count AS INTEGER) AS product_count
FROM ({PRODUCT_VIEW_COUNTS}) WHERE length(product_name) <= 100
"""

REFRESH_BROWSING_HOURS_TABLE = f"""
SELECT hour, CAST(amount AS INTEGER) AS amount FROM ({HOURLY_REQUEST_COUNTS})
"""

_SESSIONS = f"""
t AS (SELECT client, event_time, path FROM requests WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                AS new_visit FROM g),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY client ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM f),
k AS (SELECT *, regexp_matches(path, '{_ROUTE}') AND starts_with(path, '/department/') AS routed,
             regexp_extract(path, '{_ROUTE}', 3) AS product, regexp_extract(path, '{_ROUTE}', 4) AS cart
      FROM n),
sessions AS (
  SELECT client, min(event_time) AS session_start, max(event_time) AS session_end,
         count(*) AS requests,
         count(*) FILTER (WHERE routed AND product <> '' AND cart = '') AS product_views,
         count(*) FILTER (WHERE routed AND product <> '' AND cart <> '') AS cart_adds
  FROM k GROUP BY client, visit
)"""

CART_CONVERSION_BY_REFERER_HOST = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT client, event_time, path,
             CASE WHEN regexp_matches(referer, '^https?://')
                  THEN regexp_extract(referer, '^https?://([^/?]*)', 1) END AS host
      FROM requests WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                AS new_visit FROM g),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY client ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM f),
k AS (SELECT *, starts_with(path, '/department/') AND regexp_matches(path, '{_ROUTE}')
                AND regexp_extract(path, '{_ROUTE}', 3) <> ''
                AND regexp_extract(path, '{_ROUTE}', 4) <> '' AS cart FROM n),
first_t AS (SELECT client, visit, min(event_time) AS t0, bool_or(cart) AS has_cart
            FROM k GROUP BY 1, 2),
entry AS (SELECT k.client, k.visit,
                 min(k.host) FILTER (WHERE k.host IS NOT NULL) AS some_host,
                 bool_or(k.host IS NULL) AS any_null
          FROM k JOIN first_t USING (client, visit) WHERE k.event_time = first_t.t0
          GROUP BY 1, 2),
v AS (SELECT CASE WHEN any_null THEN NULL ELSE some_host END AS referer_host, has_cart
      FROM entry JOIN first_t USING (client, visit))
SELECT referer_host, count(*) AS visits, count(*) FILTER (WHERE has_cart) AS cart_visits,
       count(*) FILTER (WHERE has_cart) / count(*) AS conversion
FROM v GROUP BY 1
"""

SESSION_PATHS = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT client, event_time, path FROM requests WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY client ORDER BY event_time, path) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                AS new_visit FROM g),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY client ORDER BY event_time, path
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM f),
s AS (SELECT path,
             lag(path, 1) OVER (PARTITION BY client, visit ORDER BY event_time, path) AS p1,
             lag(path, 2) OVER (PARTITION BY client, visit ORDER BY event_time, path) AS p2
      FROM n)
SELECT p2 AS first_path, p1 AS second_path, path AS third_path, count(*) AS occurrences
FROM s WHERE p2 IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_PRODUCT_VIEWS = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
v AS (SELECT {_percent_decode('r.product')} AS product_name, ts_text FROM routes
      WHERE r.product <> '' AND r.cart = ''),
d AS (SELECT product_name,
             CASE WHEN regexp_matches(ts_text, '^\\d{{2}}/[A-Za-z]{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}$')
                   AND try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
                  THEN CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE) END AS wall_date
      FROM v WHERE product_name IS NOT NULL)
SELECT wall_date, product_name, count(*) AS views FROM d WHERE wall_date IS NOT NULL
GROUP BY 1, 2
"""

CLIENT_SESSIONS = f"""
WITH {_LINES}, {_PARSED}, {_SESSIONS}
SELECT client, session_start, session_end, requests, product_views, cart_adds FROM sessions
"""

RETURNING_CLIENTS = f"""
WITH {_LINES}, {_PARSED}, {_SESSIONS},
d AS (SELECT client, count(DISTINCT CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE)) AS days,
             min(CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE)) AS first_date,
             max(CAST(strptime(substr(ts_text, 1, 11), '%d/%b/%Y') AS DATE)) AS last_date
      FROM requests WHERE event_time IS NOT NULL GROUP BY 1),
v AS (SELECT client, count(*) AS visits FROM sessions GROUP BY 1)
SELECT d.client, days, visits, first_date, last_date,
       CAST(last_date - first_date AS INTEGER) AS span_days
FROM d JOIN v USING (client) WHERE days > 1
"""

SEARCH_TO_CART_BY_TERM = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT client, event_time, path FROM requests WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                AS new_visit FROM g),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY client ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM f),
k AS (SELECT *, starts_with(path, '/department/') AND regexp_matches(path, '{_ROUTE}')
                AND regexp_extract(path, '{_ROUTE}', 3) <> ''
                AND regexp_extract(path, '{_ROUTE}', 4) <> '' AS cart,
             CASE WHEN starts_with(path, '/search?') AND regexp_matches(substr(path, 9), '(^|&)q=')
                  THEN {_form_decode("regexp_extract(substr(path, 9), '(?:^|&)q=([^&]*)', 1)")}
             END AS term
      FROM n),
s AS (SELECT client, visit, term, min(event_time) AS searched FROM k
      WHERE term IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT client, visit, max(event_time) AS last_cart FROM k WHERE cart GROUP BY 1, 2)
SELECT term, count(*) AS visits,
       count(*) FILTER (WHERE c.last_cart > s.searched) AS cart_visits,
       count(*) FILTER (WHERE c.last_cart > s.searched) / count(*) AS rate
FROM s LEFT JOIN c USING (client, visit) GROUP BY term
"""

VISIT_FUNNEL_BY_ENTRY_PAGE = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT client, event_time, path FROM requests WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                AS new_visit FROM g),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY client ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM f),
k AS (SELECT *, starts_with(path, '/department/') AND regexp_matches(path, '{_ROUTE}')
                AND regexp_extract(path, '{_ROUTE}', 3) <> '' AS product_route,
             regexp_extract(path, '{_ROUTE}', 4) <> '' AS cart_flag FROM n),
v AS (SELECT client, visit, arg_min(path, (event_time, path)) AS entry_page,
             bool_or(product_route AND NOT cart_flag) AS pv, bool_or(product_route AND cart_flag) AS ca,
             bool_or(starts_with(path, '/checkout')) AS co
      FROM k GROUP BY 1, 2)
SELECT entry_page, count(*) AS visits, count(*) FILTER (WHERE pv) AS product_visits,
       count(*) FILTER (WHERE ca) AS cart_visits, count(*) FILTER (WHERE co) AS checkout_visits
FROM v GROUP BY 1
"""

SESSION_SUMMARY = f"""
WITH {_LINES}, {_PARSED}, {_SESSIONS}
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, count(*) AS sessions,
       avg(requests) AS avg_requests,
       avg((epoch(session_end) - epoch(session_start)) / 60.0) AS avg_minutes,
       count(*) FILTER (WHERE requests = 1) AS bounces,
       count(*) FILTER (WHERE cart_adds > 0) AS cart_sessions
FROM sessions GROUP BY 1
"""

BROWSE_SELL_RANK_COMPARISON = f"""
WITH b AS (SELECT product_name, row_number() OVER (
             ORDER BY product_count DESC, product_name ASC) AS browse_rank
           FROM ({PRODUCT_VIEW_COUNTS})),
s AS (SELECT product_name, row_number() OVER (
        ORDER BY orders DESC NULLS FIRST, product_name ASC) AS sell_rank
      FROM ({UNITS_SOLD_BY_PRODUCT}) WHERE product_name IS NOT NULL)
SELECT coalesce(b.product_name, s.product_name) AS product_name, browse_rank, sell_rank,
       sell_rank - browse_rank AS rank_gap
FROM b FULL OUTER JOIN s ON b.product_name = s.product_name
"""

BASKET_PAIR_COUNTS = """
WITH f AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
b AS (SELECT DISTINCT oi.order_item_order_id AS order_id, oi.order_item_product_id AS product_id
      FROM order_items oi JOIN f ON f.order_id = oi.order_item_order_id
      WHERE oi.order_item_product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

DEDUPE_LOG_LINES = """
WITH r AS (SELECT DISTINCT ON (spool_file, line_no) * FROM access_log),
files AS (SELECT spool_file, list(value ORDER BY line_no) AS content, min(arrived_at) AS first_arrival
          FROM r GROUP BY 1),
keep AS (SELECT arg_min(spool_file, (first_arrival, spool_file)) AS spool_file FROM files
         GROUP BY content)
SELECT r.* FROM r JOIN keep USING (spool_file)
"""

CATEGORY_VIEW_SELL_GAP = f"""
WITH {_LINES}, {_TAILS}, {_ROUTES},
v AS (SELECT {_percent_decode('r.department')} AS department,
             {_percent_decode('r.category')} AS category
      FROM routes WHERE r.product <> '' AND r.cart = '' AND r.category <> ''),
views AS (SELECT department, category, count(*) AS views FROM v
          WHERE department IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
sold AS (SELECT d.department_name AS department, c.category_name AS category,
                CAST(sum(oi.order_item_quantity) AS BIGINT) AS units
         FROM products p
         JOIN order_items oi ON p.product_id = oi.order_item_product_id
         JOIN shop_orders o ON o.order_id = oi.order_item_order_id
         JOIN categories c ON c.category_id = p.product_category_id
         JOIN departments d ON d.department_id = c.category_department_id
         WHERE o.order_status IN ('COMPLETE', 'CLOSED') GROUP BY 1, 2),
j AS (SELECT coalesce(views.department, sold.department) AS department,
             coalesce(views.category, sold.category) AS category, views, units
      FROM views FULL OUTER JOIN sold
        ON views.department = sold.department AND views.category = sold.category)
SELECT department, category, views, units,
       views / (SELECT sum(views) FROM views) AS view_share,
       units / (SELECT sum(units) FROM sold) AS unit_share,
       views / (SELECT sum(views) FROM views) - units / (SELECT sum(units) FROM sold) AS gap
FROM j
"""

LATE_FILE_COUNT_DRIFT = f"""
WITH {_LINES}, {_PARSED},
t AS (SELECT spool_file, max(event_time) AS last_time FROM requests
      WHERE event_time IS NOT NULL GROUP BY 1),
a AS (SELECT spool_file, CAST(min(arrived_at) AS TIMESTAMPTZ) AS arrived_at FROM access_log
      GROUP BY 1),
late AS (SELECT spool_file FROM t JOIN a USING (spool_file)
         WHERE epoch(arrived_at) - epoch(last_time) > 24 * 3600),
fl AS (SELECT line, spool_file IN (SELECT spool_file FROM late) AS is_late FROM lines),
tl AS (SELECT is_late, regexp_extract(line, '{_CATALOG}', 5) AS tail FROM fl
       WHERE regexp_matches(line, '{_CATALOG}')),
sg AS (SELECT is_late, string_split(regexp_replace(tail, '/+$', ''), '/') AS s FROM tl),
pv AS (SELECT is_late, {_form_decode('s[5]')} AS key FROM sg WHERE len(s) = 5),
hv AS (SELECT is_late, split_part(line, ':', 2) AS key FROM fl
       WHERE strpos(line, '[') > 0 AND strpos(line, ']') > strpos(line, '[')
         AND regexp_matches(split_part(line, ':', 2), '^([01][0-9]|2[0-3])$')),
u AS (SELECT 'products' AS output, key, is_late FROM pv WHERE key IS NOT NULL
      UNION ALL SELECT 'hours', key, is_late FROM hv)
SELECT output, key, count(*) FILTER (WHERE NOT is_late) AS on_time,
       count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM u GROUP BY 1, 2
"""

_DATED_ORDERS = """
dated AS (SELECT order_id, order_customer_id AS customer, order_date AS day FROM shop_orders
          WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_customer_id IS NOT NULL
            AND order_date <> DATE '1970-01-01')"""

REPEAT_PURCHASE_PRODUCTS = f"""
WITH {_DATED_ORDERS},
bought AS (SELECT DISTINCT customer, product_name, day
           FROM dated, order_items, products
           WHERE order_item_order_id = order_id AND order_item_product_id = product_id
             AND product_name IS NOT NULL)
SELECT b.customer, b.product_name, b.day, max(e.day), CAST(b.day - max(e.day) AS INTEGER)
FROM bought b JOIN bought e ON b.customer = e.customer AND b.product_name = e.product_name AND e.day < b.day
GROUP BY b.customer, b.product_name, b.day
"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH {_DATED_ORDERS},
first AS (SELECT customer, date_trunc('month', min(day)) AS cohort FROM dated GROUP BY 1),
size AS (SELECT cohort, count(*) AS all_customers FROM first GROUP BY 1)
SELECT CAST(cohort AS DATE), date_diff('month', cohort, date_trunc('month', day)) AS months_after,
       count(DISTINCT customer), count(DISTINCT customer) / any_value(all_customers)
FROM dated JOIN first USING (customer) JOIN size USING (cohort) GROUP BY 1, 2
"""

ABANDONED_CART_PRODUCTS = f"""
WITH {_LINES}, {_PARSED}, {_SESSIONS},
added AS (SELECT client, visit, {_percent_decode("product")} AS name, max(event_time) AS at
          FROM k WHERE routed AND product <> '' AND cart <> '' GROUP BY 1, 2, 3),
paid AS (SELECT client, visit, max(event_time) AS at FROM k WHERE path = '/checkout' GROUP BY 1, 2)
SELECT name, count(*), count(*) FILTER (WHERE paid.at IS NULL OR paid.at < added.at) AS left_there,
       left_there / count(*)
FROM added LEFT JOIN paid USING (client, visit) WHERE name IS NOT NULL GROUP BY 1
"""

SEARCH_TERM_CATALOG_MATCHES = f"""
WITH terms AS (SELECT term, requests, regexp_extract_all(lower(term), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS words
               FROM ({SEARCH_TERM_COUNTS})),
names AS (SELECT DISTINCT product_id, regexp_extract_all(lower(product_name), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS has
          FROM products WHERE product_name IS NOT NULL)
SELECT term, any_value(requests), count(DISTINCT product_id)
FROM terms LEFT JOIN names ON len(words) > 0 AND list_has_all(has, words) GROUP BY 1
"""

TRAFFIC_ANOMALIES = f"""
WITH landed AS ({DEDUPE_LOG_LINES}), {_LINES.replace("access_log", "landed")}, {_PARSED},
seen AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n FROM requests
         WHERE event_time IS NOT NULL GROUP BY 1),
hours AS (SELECT h AS hour_start, coalesce(n, 0) AS requests
          FROM (SELECT unnest(generate_series((SELECT min(hour_start) FROM seen),
                                              (SELECT max(hour_start) FROM seen), INTERVAL 1 HOUR)) AS h)
          LEFT JOIN seen ON h = hour_start),
near AS (SELECT a.hour_start, a.requests, b.requests AS other FROM hours a LEFT JOIN hours b
         ON abs(epoch(a.hour_start) - epoch(b.hour_start)) IN
            (SELECT 86400 * day FROM unnest([1, 2, 3, 4, 5, 6, 7]) AS days(day))),
usual AS (SELECT hour_start, requests, median(other) AS expected FROM near GROUP BY 1, 2),
spreads AS (SELECT hour_start, median(abs(other - expected)) AS spread
            FROM near JOIN usual USING (hour_start) GROUP BY 1)
SELECT hour_start, requests, expected, spread,
       CASE WHEN requests - expected > 5 * greatest(spread, 1) THEN 'high'
            WHEN expected - requests > 5 * greatest(spread, 1) THEN 'low' END AS anomaly
FROM usual JOIN spreads USING (hour_start)
"""

TIME_TO_NEXT_ORDER = f"""
WITH {_DATED_ORDERS},
days AS (SELECT DISTINCT customer, day FROM dated),
waits AS (SELECT customer, day, (SELECT min(n.day) FROM days n WHERE n.customer = d.customer AND n.day > d.day)
                 AS next FROM days d),
lengths AS (SELECT CAST(date_diff('day', day, coalesce(next, (SELECT max(day) FROM days))) AS INTEGER) AS days,
                   count(next) AS ordered, count(*) - count(next) AS unfinished FROM waits GROUP BY 1),
risks AS (SELECT a.days, a.ordered, a.unfinished, CAST(sum(b.ordered + b.unfinished) AS BIGINT) AS waiting
          FROM lengths a JOIN lengths b ON b.days >= a.days GROUP BY ALL)
SELECT a.days, a.waiting, a.ordered, a.unfinished, product(1 - b.ordered / b.waiting) AS not_yet
FROM risks a JOIN risks b ON b.days <= a.days GROUP BY ALL
"""


BUILD_SALES_MART = """
SELECT i.order_item_id, o.order_id, CASE WHEN o.order_date <> DATE '1970-01-01' THEN o.order_date END AS order_date,
       o.order_customer_id, o.order_status IS NOT NULL AND o.order_status IN ('COMPLETE', 'CLOSED') AS fulfilled,
       p.product_id, p.product_name, c.category_name, d.department_name, i.order_item_quantity AS quantity,
       i.order_item_subtotal AS subtotal, i.order_item_product_price AS price
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_item_order_id
JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
"""

ALSO_VIEWED_PRODUCTS = f"""
WITH {_LINES}, {_PARSED}, {_SESSIONS.replace("path FROM requests", "path, user_agent FROM requests")},
v AS (SELECT DISTINCT client, visit, {_percent_decode('product')} AS name FROM k
      WHERE routed AND product <> '' AND cart = '' AND NOT contains(lower(user_agent), 'bot')),
w AS (SELECT * FROM v WHERE name IN (SELECT product_name FROM products WHERE product_name IS NOT NULL)),
c AS (SELECT name, count(*) AS visits FROM w GROUP BY name),
p AS (SELECT a.name, b.name AS other, count(*) AS shared FROM w a JOIN w b USING (client, visit)
      WHERE a.name <> b.name GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, shared / (x.visits + y.visits - shared) AS score
      FROM p JOIN c x ON x.name = p.name JOIN c y ON y.name = p.other),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, shared DESC, other) AS rank FROM s)
SELECT name AS product_name, CAST(rank AS INTEGER) AS rank, other AS also_viewed, shared, score FROM r WHERE rank <= 10
"""
STATEMENTS = {
    "read_log_lines": READ_LOG_LINES,
    "parse_access_log": PARSE_ACCESS_LOG,
    "request_line_counts": REQUEST_LINE_COUNTS,
    "catalog_path_counts": CATALOG_PATH_COUNTS,
    "top_browsed_products": TOP_BROWSED_PRODUCTS,
    "product_view_counts": PRODUCT_VIEW_COUNTS,
    "hourly_request_counts": HOURLY_REQUEST_COUNTS,
    "product_interaction_counts": PRODUCT_INTERACTION_COUNTS,
    "product_view_counts_routed": PRODUCT_VIEW_COUNTS_ROUTED,
    "top_browsing_hours": TOP_BROWSING_HOURS,
    "traffic_by_date_hour": TRAFFIC_BY_DATE_HOUR,
    "user_agent_counts": USER_AGENT_COUNTS,
    "not_found_paths": NOT_FOUND_PATHS,
    "units_sold_by_product": UNITS_SOLD_BY_PRODUCT,
    "top_selling_products": TOP_SELLING_PRODUCTS,
    "revenue_by_product": REVENUE_BY_PRODUCT,
    "daily_sales": DAILY_SALES,
    "order_status_summary": ORDER_STATUS_SUMMARY,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY,
    "catalog_hierarchy": CATALOG_HIERARCHY,
    "orphan_order_items": ORPHAN_ORDER_ITEMS,
    "duplicate_order_items": DUPLICATE_ORDER_ITEMS,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS,
    "item_price_mismatches": ITEM_PRICE_MISMATCHES,
    "catalog_requests": CATALOG_REQUESTS,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES,
    "department_category_views": DEPARTMENT_CATEGORY_VIEWS,
    "unique_visitors_by_product": UNIQUE_VISITORS_BY_PRODUCT,
    "department_traffic_rollup": DEPARTMENT_TRAFFIC_ROLLUP,
    "hour_of_day_by_department": HOUR_OF_DAY_BY_DEPARTMENT,
    "status_code_counts_by_hour": STATUS_CODE_COUNTS_BY_HOUR,
    "bytes_by_page_kind": BYTES_BY_PAGE_KIND,
    "daily_unique_clients": DAILY_UNIQUE_CLIENTS,
    "referer_host_counts": REFERER_HOST_COUNTS,
    "client_request_counts": CLIENT_REQUEST_COUNTS,
    "heavy_clients": HEAVY_CLIENTS,
    "search_term_counts": SEARCH_TERM_COUNTS,
    "navigation_transitions": NAVIGATION_TRANSITIONS,
    "sales_by_category_rollup": SALES_BY_CATEGORY_ROLLUP,
    "top_products_per_department": TOP_PRODUCTS_PER_DEPARTMENT,
    "product_funnel": PRODUCT_FUNNEL,
    "views_without_catalog_match": VIEWS_WITHOUT_CATALOG_MATCH,
    "sales_browse_anomalies": SALES_BROWSE_ANOMALIES,
    "validate_retail_tables": VALIDATE_RETAIL_TABLES,
    "validate_spool_files": VALIDATE_SPOOL_FILES,
    "late_log_files": LATE_LOG_FILES,
    "analyze_access_logs": ANALYZE_ACCESS_LOGS,
    "refresh_browsing_table": REFRESH_BROWSING_TABLE,
    "refresh_browsing_hours_table": REFRESH_BROWSING_HOURS_TABLE,
    "client_sessions": CLIENT_SESSIONS,
    "session_summary": SESSION_SUMMARY,
    "browse_sell_rank_comparison": BROWSE_SELL_RANK_COMPARISON,
    "basket_pair_counts": BASKET_PAIR_COUNTS,
    "dedupe_log_lines": DEDUPE_LOG_LINES,
    "category_view_sell_gap": CATEGORY_VIEW_SELL_GAP,
    "cart_conversion_by_referer_host": CART_CONVERSION_BY_REFERER_HOST,
    "session_paths": SESSION_PATHS,
    "daily_product_views": DAILY_PRODUCT_VIEWS,
    "returning_clients": RETURNING_CLIENTS,
    "search_to_cart_by_term": SEARCH_TO_CART_BY_TERM,
    "late_file_count_drift": LATE_FILE_COUNT_DRIFT,
    "visit_funnel_by_entry_page": VISIT_FUNNEL_BY_ENTRY_PAGE,
    "abandoned_cart_products": ABANDONED_CART_PRODUCTS,
    "search_term_catalog_matches": SEARCH_TERM_CATALOG_MATCHES,
    "repeat_purchase_products": REPEAT_PURCHASE_PRODUCTS,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS,
    "traffic_anomalies": TRAFFIC_ANOMALIES,
    "time_to_next_order": TIME_TO_NEXT_ORDER,
    "also_viewed_products": ALSO_VIEWED_PRODUCTS,
    "build_sales_mart": BUILD_SALES_MART,
}
