"""Stored result tables: restatement by date windows, versioned replacement, control rows.

A stored table is Parquet partitioned by its date column and registered in the session
catalog over its folder. Restating writes the fresh window rows first, with dynamic
partition overwrite (Spark swaps in only the partitions that received rows), and only
then empties the window partitions that no fresh row replaced. Both steps are
idempotent, so a rerun, or a resumed run, leaves the table as one complete run did.

A versioned table never overwrites: new rows go to a folder of their own, and one small
append makes them current.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from topline.functions.dates import Windows, in_windows
from topline.session import scratch_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
#: Names that stand for themselves in a folder name.
_PART = re.compile(r"^[\w .-]+$")
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Use ``mode`` for partition overwrites of catalog tables within the block."""
    previous = spark.conf.get(_OVERWRITE_MODE, "static")
    spark.conf.set(_OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


class StoredTable:
    """A result table with a fixed layout, stored at ``path`` and bound by column name.

    Opening a folder that an earlier session wrote brings its partitions into the catalog.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: T.StructType, partition_col: str = "dt"):
        if not _NAME.match(name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self.path = path
        self.schema = schema
        self.partition_col = partition_col
        self.columns = list(schema.fieldNames())
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        # An append of no rows makes the folder where it is missing, whatever store it is in.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
        spark.catalog.recoverPartitions(name)

    # -- reading -------------------------------------------------------------------
    def read(self) -> DataFrame:
        """The stored rows in the table's own column order."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.columns)

    def _bind(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns by name and cast them to the stored types."""
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"{self.name}: missing columns {missing}")
        table_order = [*(c for c in self.columns if c != self.partition_col), self.partition_col]
        types = {f.name: f.dataType for f in self.schema.fields}
        bound = df.select(*[F.col(c).cast(types[c]).alias(c) for c in table_order])
        # Cluster rows by partition before the write so each date gets a few
        # well-sized files; adaptive execution splits a date that is too large.
        return bound.hint("rebalance", self.partition_col)

    # -- writing -------------------------------------------------------------------
    def replace(self, df: DataFrame) -> None:
        """Replace every stored row with ``df``. If computing ``df`` fails, the old rows are untouched."""
        self.restate(df, None, None, scratch_dir(self.spark, self.name))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for and keep all others."""
        with _overwrite_mode(self.spark, "dynamic"):
            self._bind(df).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def empty_partitions(self, days: Sequence[_dt.date]) -> None:
        """Remove the rows of the given partition dates."""
        if not days:
            return
        data_cols = [f for f in self.schema.fields if f.name != self.partition_col]
        view = f"empty_{uuid.uuid4().hex[:10]}"
        self.spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(view)
        try:
            select = ", ".join(f"`{f.name}`" for f in data_cols)
            with _overwrite_mode(self.spark, "static"):
                for day in sorted(set(days)):
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE `{self.name}` PARTITION (`{self.partition_col}` = DATE'{day.isoformat()}') "
                        f"SELECT {select} FROM {view}"
                    )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.name)

    def restate(self, fresh: DataFrame, as_of: _dt.date | None, windows: Windows | None, staging_path: str) -> dict[str, int]:
        """Make the window dates hold exactly the fresh rows; leave all other dates alone.

        ``windows=None`` means every date.

        The fresh rows are first written to ``staging_path`` (a new folder in the shared
        scratch area), which fixes them for the rest of the run and cuts their lineage.
        """
        return self._restate(fresh, F.lit(True) if windows is None else in_windows(F.col(self.partition_col), as_of, windows), staging_path)

    def restate_days(self, fresh: DataFrame, days: Sequence[_dt.date], staging_path: str) -> dict[str, int]:
        """Make the given dates hold exactly the fresh rows, as ``restate`` does for windows."""
        return self._restate(fresh, F.col(self.partition_col).isin(*days), staging_path)

    def _restate(self, fresh: DataFrame, window: Column, staging_path: str) -> dict[str, int]:
        col = self.partition_col
        self._bind(fresh.where(window)).write.mode("errorifexists").parquet(staging_path)
        staged = self.spark.read.parquet(staging_path)
        fresh_days = {r[0] for r in staged.select(col).distinct().collect()}
        stored_days = {r[0] for r in self.read().where(window).select(col).distinct().collect()}
        self.overwrite_partitions(staged)
        leftover = sorted(stored_days - fresh_days)
        self.empty_partitions(leftover)
        return {"fresh_dates": len(fresh_days), "emptied_dates": len(leftover)}


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only Parquet table (control and status history)."""
    df.write.mode("append").parquet(path)


class VersionedTable:
    """Rows that are replaced in one commit: all of them, or those of some values of ``part_col``.

    Every write goes to a new version folder; rows in the commit history then make it
    current. A write that fails leaves the last version in place. With ``part_col`` each
    value has a folder of its own in the version, which holds its rows alone, or none.
    """

    COMMITS = "part string, version string, committed_ts timestamp"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_col: str | None = None):
        self.spark, self.path, self.schema, self.part_col = spark, path, schema, part_col

    def _version(self, version: str) -> str:
        return f"{self.path}/versions/{version}"

    def _folder(self, part: str, version: str) -> str:
        return f"{self._version(version)}/{self.part_col}={part}" if self.part_col else self._version(version)

    def replace(self, df: DataFrame, parts: Sequence[str] = ("",)) -> None:
        """Make ``df`` the rows of ``parts``; a part without rows in ``df`` is empty afterwards."""
        if self.part_col and not all(_PART.match(part) for part in parts):
            raise ValueError(f"not plain names of parts: {list(parts)}")
        version = uuid.uuid4().hex
        rows = df.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
        if self.part_col:
            rows.where(F.col(self.part_col).isin(*parts)).write.partitionBy(self.part_col).parquet(self._version(version))
            written = {str(r[0]) for r in self._read(version).select(self.part_col).distinct().collect()}
            empty = self.spark.createDataFrame([], T.StructType([f for f in self.schema if f.name != self.part_col]))
            for part in set(parts) - written:
                empty.write.parquet(self._folder(part, version))
        else:
            rows.write.parquet(self._version(version))
        now = _dt.datetime.now(_dt.timezone.utc)
        append_rows(self.spark.createDataFrame([(part, version, now) for part in parts], self.COMMITS).coalesce(1), f"{self.path}/commits")

    def _read(self, version: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._version(version)).select(*self.schema.fieldNames())

    def versions(self) -> dict[str, str]:
        """The current version of each part; none before the first commit."""
        try:
            commits = self.spark.read.schema(self.COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r[0]: r[1] for r in commits.groupBy("part").agg(F.max_by("version", "committed_ts")).collect()}

    def folders(self) -> dict[str, str]:
        """The folder with the current rows of each part, for readers that take one part alone."""
        return {part: self._folder(part, version) for part, version in self.versions().items()}

    def read(self) -> DataFrame:
        """The current rows; none before the first commit."""
        rows = self.spark.createDataFrame([], self.schema)
        current: dict[str, list[str]] = {}
        for part, version in self.versions().items():
            current.setdefault(version, []).append(part)
        for version, parts in current.items():
            found = self._read(version)
            rows = rows.unionByName(found.where(F.col(self.part_col).isin(parts)) if self.part_col else found)
        return rows


def write_market_extracts(df: DataFrame, path: str, markets: Sequence[str]) -> None:
    """Replace the extracts of ``markets``, also of those without rows, and keep the others."""
    VersionedTable(df.sparkSession, path, df.schema, "market").replace(df, markets)


def read_watermarks(control: DataFrame) -> DataFrame:
    """Current watermark of each report: its row with the latest ``updated_ts``."""
    return control.groupBy("report").agg(
        F.max_by("watermark_dt", "updated_ts").alias("watermark_dt"),
        F.max("updated_ts").alias("updated_ts"),
    )
