"""Source freshness, publication gates and report watermarks.

Each check returns a small status DataFrame, so it can be stored, compared and joined
like any other result; a job fetches its single row only to decide whether to write.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.config import LOOKBACK_DAYS, MAX_LAG_DAYS, RANKING_REPORT, WEEKLY_REPORT
from topline.functions.dates import as_date, in_lookback, shift
from topline.sources.store import read_watermarks


def latest_date(df: DataFrame, as_of: _dt.date, lookback: int = LOOKBACK_DAYS, date_col: str = "dt",
                alias: str = "latest_dt") -> DataFrame:
    """One row: the greatest date on or after ``as_of - lookback``, null when there is none."""
    return df.where(in_lookback(F.col(date_col), as_of, lookback)).agg(F.max(date_col).alias(alias))


def source_freshness(sources: Mapping[str, DataFrame], as_of: _dt.date, lookback: int = LOOKBACK_DAYS,
                     max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Latest loaded date, lag in days and staleness of each source, one row per source.

    A source is stale when it has no date in the lookback or its latest date is more
    than ``max_lag`` days before ``as_of``.
    """
    day = as_date(as_of)
    parts = [latest_date(df, day, lookback).select(F.lit(name).alias("source"), "latest_dt")
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "source",
        "latest_dt",
        F.datediff(F.lit(day), F.col("latest_dt")).cast("int").alias("lag_days"),
        F.coalesce(F.col("latest_dt") < F.lit(shift(day, -max_lag)), F.lit(True)).alias("stale"),
    )


def freshness_gate(freshness: DataFrame, as_of: _dt.date, require: str = "any") -> DataFrame:
    """One row: how many sources are stale and whether the report may be published.

    ``require="any"`` passes when at least one source is fresh; ``require="all"`` passes
    only when no source is stale.
    """
    if require not in ("any", "all"):
        raise ValueError("require must be 'any' or 'all'")
    stale = F.sum(F.col("stale").cast("int")).cast("int")
    total = F.count(F.lit(1)).cast("int")
    agg = freshness.agg(stale.alias("stale_sources"), total.alias("sources"))
    ready = (F.col("stale_sources") < F.col("sources")) if require == "any" else (F.col("stale_sources") == 0)
    return agg.select(F.lit(as_date(as_of)).alias("as_of"), "stale_sources", ready.alias("ready"))


def single_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked with ``unionByName`` and folded by one global aggregate,
    which avoids a join of single rows (a cartesian product in the plan).
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = []
    for frame in frames:
        columns.extend(c for c in frame.columns if c not in columns)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def current_watermark(control: DataFrame, report: str, alias: str = "watermark_dt") -> DataFrame:
    """One row: the report's watermark from its latest control row, null when it has none."""
    return (control.where(F.col("report") == F.lit(report))
            .agg(F.max_by("watermark_dt", "updated_ts").alias(alias)))


def report_due(perf: DataFrame, control: DataFrame, as_of: _dt.date, report: str = WEEKLY_REPORT,
               lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: latest data date, due date, and ``ready`` once the data reaches the due date."""
    data = latest_date(perf, as_of, lookback, alias="data_dt")
    due = current_watermark(control, report, alias="due_dt")
    joined = single_row(data, due)
    return joined.select("data_dt", "due_dt",
                         F.coalesce(F.col("data_dt") >= F.col("due_dt"), F.lit(False)).alias("ready"))


def ranking_stale(previous_quarter: DataFrame, control: DataFrame, report: str = RANKING_REPORT,
                  force: bool = False) -> DataFrame:
    """One row: whether the stored ranking must be rebuilt.

    Rebuild when the previous quarter ends after the date the ranking covers, or when
    no ranking is recorded; never when the previous quarter is unknown.
    """
    ranked = current_watermark(control, report, alias="ranked_through")
    joined = single_row(previous_quarter.select("qtr_end_dt"), ranked)
    rebuild = (F.when(F.col("qtr_end_dt").isNull(), F.lit(False))
               .when(F.lit(force) | F.col("ranked_through").isNull(), F.lit(True))
               .otherwise(F.col("qtr_end_dt") > F.col("ranked_through")))
    return joined.select("qtr_end_dt", "ranked_through", rebuild.alias("rebuild"))


__all__ = [
    "latest_date",
    "source_freshness",
    "freshness_gate",
    "current_watermark",
    "single_row",
    "report_due",
    "ranking_stale",
    "read_watermarks",
]
