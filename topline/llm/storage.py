"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline.session import scratch_dir

#: Keys that a broadcast may hold: 16 MB or so.
LISTED = 500_000
#: Whole documents that Python gets at once.
BATCH_ROWS = 2000


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, jobs hand at most ``rows`` rows at once to Python: whole documents need smaller batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = int(spark.conf.get(name))
    with _setting(spark, name, str(min(rows, previous) if previous > 0 else rows)):
        yield


def dropping_shuffles(spark: SparkSession):
    """Shuffle files of the queries built and run within the block go once each is done, not when the driver collects its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read only the columns they need, and a lost executor costs no recomputation. The shuffle files of
    the write go with it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    with dropping_shuffles(df.sparkSession):
        df.write.mode("overwrite").parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``df`` less the rows whose ``key`` is in ``rows``. A list of up to LISTED keys is broadcast."""
    keys = stored(rows.select(key).distinct(), "dropped")
    return df.join(F.broadcast(keys) if keys.count() <= LISTED else keys, key, "left_anti").select(df.columns)
