"""Reading the shop's tables from a folder of Parquet data sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = ("departments", "categories", "products", "shop_orders", "order_items")
LOG_TABLE = "access_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` data sets.

    The scan is lazy: later selects and filters prune columns and push
    predicates into the Parquet reader.
    """
    return spark.read.parquet(table_path(folder, name))


def read_log_records(spark: SparkSession, *folders: str) -> DataFrame:
    """Landed log records (spool_file, line_no, arrived_at, value) of one or
    more folders, read as one bag of records (a UNION ALL)."""
    if not folders:
        raise ValueError("at least one log folder is needed")
    frames = [read_table(spark, f, LOG_TABLE) for f in folders]
    return reduce(lambda a, b: a.unionByName(b), frames)


class ShopTables:
    """Lazy access to the retail tables and the access log of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name == LOG_TABLE:
            return read_log_records(self.spark, self.folder)
        if name in RETAIL_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
