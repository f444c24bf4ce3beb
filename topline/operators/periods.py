"""Calendar lookups: restatement windows, quarters and retail weeks.

The calendar holds one row per day, so its size is bounded by the days it covers and
it is broadcast wherever it is joined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.config import LOOKBACK_DAYS, RESTATEMENT_WINDOWS
from topline.functions.dates import Windows, days_back, in_windows, window_id
from topline.operators.freshness import latest_date


def restatement_windows(calendar: DataFrame, as_of: _dt.date, windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Calendar dates the weekly run restates, with their window number and days back."""
    return (calendar.where(in_windows("cal_dt", as_of, windows))
            .select(F.col("cal_dt").alias("dt"),
                    window_id("cal_dt", as_of, windows).alias("window_id"),
                    days_back("cal_dt", as_of).cast("int").alias("days_back")))


def quarters(calendar: DataFrame) -> DataFrame:
    """One row per quarter with its first and last dates."""
    return calendar.groupBy("qtr_id").agg(F.max("qtr_beg_dt").alias("qtr_beg_dt"),
                                          F.max("qtr_end_dt").alias("qtr_end_dt"))


def data_date(perf: DataFrame, as_of: _dt.date, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: the latest performance date in the lookback (null when there is none)."""
    return latest_date(perf, as_of, lookback, alias="data_dt")


def previous_quarter(calendar: DataFrame, data_dt: DataFrame) -> DataFrame:
    """One row: id and bounds of the quarter before the one holding ``data_dt``.

    ``data_dt`` is a one-row frame; every output column is null when its date is null.
    Quarter ids are consecutive across years.
    """
    cal = F.broadcast(calendar.select("cal_dt", "qtr_id"))
    prev_id = (data_dt.join(cal, F.col("data_dt") == F.col("cal_dt"), "left")
               .select((F.col("qtr_id") - 1).alias("qtr_id")))
    return prev_id.join(F.broadcast(quarters(calendar)), "qtr_id", "left").select(
        F.col("qtr_id").cast("int").alias("qtr_id"), "qtr_beg_dt", "qtr_end_dt")


def quarter_dates(calendar: DataFrame, chosen: DataFrame) -> DataFrame:
    """Calendar dates of the chosen quarters: ``(cal_dt, qtr_id)`` plus any other columns of ``chosen``."""
    return calendar.select("cal_dt", "qtr_id").join(F.broadcast(chosen), "qtr_id")


def next_due_date(calendar: DataFrame, data_dt: DataFrame) -> DataFrame:
    """One row: the Saturday ending the retail week that holds the day after ``data_dt``."""
    cal = F.broadcast(calendar.select("cal_dt", "retail_week_beg_dt"))
    return (data_dt.join(cal, F.date_add(F.col("data_dt"), 1) == F.col("cal_dt"), "left")
            .select("data_dt", F.date_add(F.col("retail_week_beg_dt"), 6).alias("next_due_dt")))


def with_calendar(df: DataFrame, calendar: DataFrame, columns: list[str], date_col: str = "dt") -> DataFrame:
    """Attach calendar attributes of each row's date through a broadcast hash join."""
    cal = F.broadcast(calendar.select(F.col("cal_dt"), *columns))
    return df.join(cal, F.col(date_col) == F.col("cal_dt"), "left").drop("cal_dt")
