"""Append-only run status history of the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline.schemas import RUN_STATUS
from topline.sources.store import append_rows


def status_rows(df: DataFrame, job: str, as_of: _dt.date, step: str, outcome, detail) -> DataFrame:
    """Turn each row of ``df`` into a status row; ``outcome`` and ``detail`` are columns of ``df``."""
    return df.select(
        F.lit(job).alias("job"), F.lit(as_of).alias("as_of"), F.lit(step).alias("step"),
        outcome.cast("string").alias("outcome"), detail.cast("string").alias("detail"),
        F.current_timestamp().alias("recorded_ts"),
    )


def record(spark: SparkSession, path: str, job: str, as_of: _dt.date, step: str, outcome: str, detail: str = "") -> None:
    """Append one status row."""
    row = spark.createDataFrame([(job, as_of, step, outcome, detail, _dt.datetime.now(_dt.timezone.utc))], RUN_STATUS)
    append_rows(row, path)


def read_status(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_STATUS).parquet(path)
