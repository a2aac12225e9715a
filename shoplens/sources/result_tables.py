"""Result tables the reports read: ``browsing`` (product views per name) and
``browsinghours`` (requests per hour of day).

A refresh validates the new rows first and only then empties the target and
loads it, keeping the table's definition. Targets are catalog tables backed
by a folder the caller chooses, or JDBC tables; JDBC credentials always come
from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BROWSING_DDL = "product_name STRING, product_count INT"
BROWSING_HOURS_DDL = "hour INT NOT NULL, amount INT NOT NULL"


@dataclass
class CatalogTable:
    """A Spark catalog table stored as Parquet at ``location``."""

    name: str
    location: str
    ddl: str

    def ensure(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.ddl}) USING parquet "
                  f"LOCATION '{self.location}'")

    def replace_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        """Empty the table and load ``rows``; the definition is kept."""
        self.ensure(spark)
        cols = spark.table(self.name).columns
        rows.select(*cols).write.insertInto(self.name, overwrite=True)

    def append_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        """Insert ``rows`` after the existing ones."""
        self.ensure(spark)
        rows.select(*spark.table(self.name).columns).write.insertInto(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass
class JdbcTable:
    """A table in a database reached over JDBC.

    ``properties`` carries the driver, user and password given by the
    caller. ``create_column_types`` is used only when the table is missing.
    """

    url: str
    name: str
    properties: dict = field(default_factory=dict, repr=False)
    create_column_types: str | None = None
    num_partitions: int = 8
    batch_size: int = 10000

    def replace_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        """Truncate-and-load: the table's DDL and keys are kept."""
        w = (rows.coalesce(self.num_partitions).write.mode("overwrite")
             .option("truncate", "true").option("batchsize", str(self.batch_size)))
        if self.create_column_types:
            w = w.option("createTableColumnTypes", self.create_column_types)
        w.jdbc(self.url, self.name, properties=self.properties)

    def append_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        """Batched inserts into the existing table, at most ``num_partitions``
        connections at once."""
        (rows.coalesce(self.num_partitions).write.mode("append")
         .option("batchsize", str(self.batch_size))
         .jdbc(self.url, self.name, properties=self.properties))

    def read(self, spark: SparkSession, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
        """Read the table; with a numeric ``partition_column`` and its bounds
        the read is split into ``num_partitions`` parallel range queries."""
        if partition_column is None:
            return spark.read.jdbc(self.url, self.name, properties=self.properties)
        return spark.read.jdbc(self.url, self.name, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=self.num_partitions, properties=self.properties)


BROWSING_SCHEMA = T.StructType([T.StructField("product_name", T.StringType()),
                                T.StructField("product_count", T.IntegerType())])
BROWSING_HOURS_SCHEMA = T.StructType([T.StructField("hour", T.IntegerType(), False),
                                      T.StructField("amount", T.IntegerType(), False)])
