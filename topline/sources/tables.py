"""The source tables with their declared schemas, from a folder, the session catalog or a database.

The jobs take any of these. In a folder, a table named ``name`` lives at ``{root}/{name}.parquet``:
one file, or a folder of files that may be partitioned by ``dt=...`` so that date filters prune
whole folders. Warehouse tables are bound to the declared columns by name, whatever their order,
and cast to the declared types.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema (no schema inference)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def bind(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of source table ``name``, in their order and types."""
    schema = schemas.TABLES[name]
    have = {c.lower() for c in df.columns}
    if missing := [c for c in schema.fieldNames() if c not in have]:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def read_jdbc(spark: SparkSession, url: str, table: str, date_column: str, first_day: str, last_day: str,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a warehouse table over JDBC, split into parallel reads by date range.

    Each of the ``partitions`` reads fetches one slice of ``date_column`` between
    ``first_day`` and ``last_day``, so no single connection carries the whole table.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", date_column).option("lowerBound", first_day)
              .option("upperBound", last_day).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


class Tables:
    """Lazy handles on every source table below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def txn_fact(self) -> DataFrame:
        return self.table("txn_fact")

    @cached_property
    def publisher_earnings(self) -> DataFrame:
        return self.table("publisher_earnings")

    @cached_property
    def click_fact(self) -> DataFrame:
        return self.table("click_fact")

    @cached_property
    def publisher_accounts(self) -> DataFrame:
        return self.table("publisher_accounts")

    @cached_property
    def publisher_models(self) -> DataFrame:
        return self.table("publisher_models")

    @cached_property
    def seller_accounts(self) -> DataFrame:
        return self.table("seller_accounts")

    @cached_property
    def seller_segment_hist(self) -> DataFrame:
        return self.table("seller_segment_hist")

    @cached_property
    def publisher_perf(self) -> DataFrame:
        return self.table("publisher_perf")

    @cached_property
    def b2c_perf(self) -> DataFrame:
        return self.table("b2c_perf")

    @cached_property
    def retail_calendar(self) -> DataFrame:
        return self.table("retail_calendar")

    @cached_property
    def market_programs(self) -> DataFrame:
        return self.table("market_programs")

    @cached_property
    def report_control(self) -> DataFrame:
        return self.table("report_control")

    @cached_property
    def publisher_model_log(self) -> DataFrame:
        return self.table("publisher_model_log")

    @cached_property
    def refresh_runs(self) -> DataFrame:
        return self.table("refresh_runs")


class CatalogTables(Tables):
    """The source tables of a schema in the session catalog; ``names`` maps those that are called otherwise there."""

    def __init__(self, spark: SparkSession, database: str = "default", names: Mapping[str, str] | None = None):
        super().__init__(spark, database)
        self.names = dict(names or {})

    def table(self, name: str) -> DataFrame:
        return bind(self.spark.table(f"`{self.root}`.`{self.names.get(name, name)}`"), name)


class JdbcTables(Tables):
    """The source tables of a database, over JDBC.

    Tables with a ``dt`` column are fetched in ``partitions`` slices between ``first_day`` and ``last_day``; filters on
    it reach the database. The others are dimensions and are fetched in one piece each.
    """

    def __init__(self, spark: SparkSession, url: str, first_day: str, last_day: str, partitions: int = 32,
                 properties: dict[str, str] | None = None, names: Mapping[str, str] | None = None):
        super().__init__(spark, url)
        self.days, self.partitions, self.properties, self.names = (first_day, last_day), partitions, properties, dict(names or {})

    def table(self, name: str) -> DataFrame:
        table = self.names.get(name, name)
        if "dt" in schemas.TABLES[name].fieldNames():
            return bind(read_jdbc(self.spark, self.root, table, "dt", *self.days, self.partitions, self.properties), name)
        return bind(self.spark.read.jdbc(self.root, table, properties=self.properties), name)


def register_tables(spark: SparkSession, root: str, database: str) -> CatalogTables:
    """Declare the source tables of folder ``root`` in the session catalog, over their files, and return them from there."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in schemas.TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet LOCATION '{root.rstrip('/')}/{name}.parquet'")
    return CatalogTables(spark, database)
