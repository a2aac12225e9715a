"""shoplens: clickstream and sales analytics for a web shop, on Apache Spark.

The library turns raw web-server access logs and the shop's retail tables
(departments, categories, products, orders, order lines) into traffic and
sales reports. Every job is a declarative DataFrame plan, so Catalyst prunes
columns, pushes filters into the Parquet scans and picks join strategies.

Packages:

- ``shoplens.functions``: column expressions (log parsing, URL decoding, time).
- ``shoplens.sources``: table and file readers and writers.
- ``shoplens.operators``: DataFrame -> DataFrame jobs (counts, joins, reports).
- ``shoplens.plans``: runnable jobs that read a table folder, and multi-stage runs.
- ``shoplens.streaming``: Structured Streaming jobs over landed log files.
"""

__version__ = "0.1.0"
