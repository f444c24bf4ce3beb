"""Analytic reports over the stored daily table and the raw transactions.

Calendar attributes come from a broadcast hash join (the calendar has one row per
day), so each report is a map-side join followed by one aggregation with map-side
combining. Ratios are computed in double precision and are null on a zero denominator.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.config import RESTATEMENT_WINDOWS, UNATTRIBUTED_PUBLISHER
from topline.functions.dates import Windows, window_id
from topline.operators.periods import with_calendar
from topline.operators.rollups import affiliate_rows
from topline.operators.sellers import flag_b2c
from topline.schemas import MONEY_SUM


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _both(prefix: str) -> Column:
    return F.col(f"{prefix}_desktop") + F.col(f"{prefix}_mobile")


def publisher_weekly(perf: DataFrame, calendar: DataFrame) -> DataFrame:
    """Retail-week (Sunday to Saturday) rollup of the stored daily table per publisher."""
    weekly = with_calendar(perf, calendar, ["retail_week_beg_dt"]).withColumnRenamed("retail_week_beg_dt", "week_beg_dt")
    return weekly.groupBy("week_beg_dt", "program_id", "publisher_id").agg(
        F.sum(_both("trans")).cast("bigint").alias("trans"),
        F.sum(_both("igmb")).cast(MONEY_SUM).alias("igmb"),
        F.sum(_both("irev")).cast(MONEY_SUM).alias("irev"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )


def market_weekly_totals(perf: DataFrame, calendar: DataFrame, markets: DataFrame,
                         unattributed: int = UNATTRIBUTED_PUBLISHER) -> DataFrame:
    """Retail-week totals per market, a market summing its programmes, with distinct publishers."""
    weekly = publisher_weekly(perf, calendar)
    pairs = F.broadcast(markets.select("market", "program_id").distinct())
    pub = F.col("publisher_id")
    return weekly.join(pairs, "program_id").groupBy("market", "week_beg_dt").agg(
        F.sum("igmb").cast(MONEY_SUM).alias("igmb"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("trans").cast("bigint").alias("trans"),
        F.count_distinct(F.when(pub != F.lit(unattributed), pub)).cast("bigint").alias("publishers"),
    )


def publisher_quarterly_kpis(perf: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quarterly publisher totals with cost per click and iGMB per unit of spend."""
    rows = with_calendar(perf, calendar, ["qtr_id"])
    sums = rows.groupBy("qtr_id", "program_id", "publisher_id").agg(
        F.sum(_both("igmb")).cast(MONEY_SUM).alias("igmb"),
        F.sum(_both("irev")).cast(MONEY_SUM).alias("irev"),
        F.sum(_both("trans")).cast("bigint").alias("trans"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    return sums.select("*", _ratio(F.col("spend"), F.col("clicks")).alias("cost_per_click"),
                       _ratio(F.col("igmb"), F.col("spend")).alias("igmb_per_spend"))


def device_mix_weekly(perf: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mobile share of iGMB and transaction lines per programme and retail week."""
    rows = with_calendar(perf, calendar, ["retail_week_beg_dt"]).withColumnRenamed("retail_week_beg_dt", "week_beg_dt")
    sums = rows.groupBy("week_beg_dt", "program_id").agg(
        F.sum("igmb_mobile").cast(MONEY_SUM).alias("igmb_mobile"),
        F.sum(_both("igmb")).cast(MONEY_SUM).alias("igmb_total"),
        F.sum("trans_mobile").cast("bigint").alias("trans_mobile"),
        F.sum(_both("trans")).cast("bigint").alias("trans_total"),
    )
    return sums.select("*", _ratio(F.col("igmb_mobile"), F.col("igmb_total")).alias("mobile_igmb_share"),
                       _ratio(F.col("trans_mobile"), F.col("trans_total")).alias("mobile_trans_share"))


PERIOD_NAMES = ("recent", "quarter_ago", "year_ago")


def period_comparison(daily: DataFrame, as_of: _dt.date, windows: Windows = RESTATEMENT_WINDOWS,
                      names: tuple[str, ...] = PERIOD_NAMES) -> DataFrame:
    """Each publisher's totals over the recent window and the same spans a quarter and a year back."""
    wid = window_id("dt", as_of, windows)
    period = None
    for i, name in enumerate(names, start=1):
        period = (F.when if period is None else period.when)(wid == i, F.lit(name))
    rows = daily.select("*", period.alias("period")).where(F.col("period").isNotNull())
    return rows.groupBy("program_id", "publisher_id", "period").agg(
        F.sum(_both("igmb")).cast(MONEY_SUM).alias("igmb"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(_both("trans")).cast("bigint").alias("trans"),
    )


def unattributed_share(txn: DataFrame, calendar: DataFrame, unattributed: int = UNATTRIBUTED_PUBLISHER) -> DataFrame:
    """Monthly share of affiliate iGMB credited to no publisher, per programme."""
    rows = with_calendar(affiliate_rows(txn, windows=None), calendar, ["month_id"])
    value = F.coalesce(F.col("igmb"), F.lit(0))
    orphan = F.col("publisher_id").isNull() | (F.col("publisher_id") == F.lit(unattributed))
    sums = rows.groupBy("program_id", "month_id").agg(
        F.sum(value).cast(MONEY_SUM).alias("igmb_total"),
        F.sum(F.when(orphan, value).otherwise(F.lit(0))).cast(MONEY_SUM).alias("igmb_unattributed"),
    )
    return sums.select("*", _ratio(F.col("igmb_unattributed"), F.col("igmb_total")).alias("share"))


def publisher_activity_span(txn: DataFrame, unattributed: int = UNATTRIBUTED_PUBLISHER) -> DataFrame:
    """First and last affiliate dates, active days, programmes and distinct lines per publisher."""
    rows = affiliate_rows(txn, windows=None).where(F.col("publisher_id") != F.lit(unattributed))
    return rows.groupBy("publisher_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").cast("bigint").alias("active_days"),
        F.count_distinct("program_id").cast("bigint").alias("programs"),
        F.count_distinct("trans_id", "item_id").cast("bigint").alias("lines"),
    )


def b2c_share_quarterly(txn: DataFrame, sellers: DataFrame, segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of each publisher's affiliate iGMB that comes from B2C sellers, per quarter.

    Lines are summed per (day, programme, publisher, seller) before classification, so the
    seller-day join sees one row per seller per publisher and day.
    """
    per_seller = (affiliate_rows(txn, windows=None)
                  .groupBy("dt", "program_id", "publisher_id", "seller_id")
                  .agg(F.sum(F.coalesce(F.col("igmb"), F.lit(0))).alias("igmb")))
    rows = with_calendar(flag_b2c(per_seller, sellers, segments), calendar, ["qtr_id"])
    sums = rows.groupBy("qtr_id", "program_id", "publisher_id").agg(
        F.sum("igmb").cast(MONEY_SUM).alias("total_igmb"),
        F.sum(F.when(F.col("is_b2c"), F.col("igmb")).otherwise(F.lit(0))).cast(MONEY_SUM).alias("b2c_igmb"),
    )
    return sums.select("*", _ratio(F.col("b2c_igmb"), F.col("total_igmb")).alias("b2c_share"))


def distinct_sellers_approx(txn: DataFrame, calendar: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct sellers (HyperLogLog sketches) and exact line count per quarter and publisher."""
    rows = with_calendar(affiliate_rows(txn, windows=None), calendar, ["qtr_id"])
    return rows.groupBy("qtr_id", "program_id", "publisher_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seller_id", lg_k)).cast("bigint").alias("sellers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def market_change_drivers(perf: DataFrame, calendar: DataFrame, markets: DataFrame,
                          unattributed: int = UNATTRIBUTED_PUBLISHER) -> DataFrame:
    """Each market's change in iGMB from one retail week to the next, by what its publishers did.

    Every weekly sum counts as the later week and, seven days on, as the earlier one, so both weeks meet in one
    aggregation without a self-join. Weeks that a market lacks have no comparison.
    """
    pairs = F.broadcast(markets.select("market", "program_id").distinct())
    publisher = F.when(F.col("publisher_id") != unattributed, F.col("publisher_id")).alias("publisher_id")
    weekly = publisher_weekly(perf, calendar).where(F.col("week_beg_dt").isNotNull()).join(pairs, "program_id").groupBy(
        "market", "week_beg_dt", publisher).agg(F.coalesce(F.sum("igmb"), F.lit(0)).alias("igmb"))
    shifted = F.date_add("week_beg_dt", 7).alias("week_beg_dt")
    both = weekly.withColumnRenamed("igmb", "after").unionByName(
        weekly.select("market", shifted, "publisher_id", F.col("igmb").alias("before")), allowMissingColumns=True)
    moved = both.groupBy("market", "week_beg_dt", "publisher_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    driver = (F.when(F.col("publisher_id").isNull(), "unattributed").when(F.col("before").isNull(), "started").when(F.col("after").isNull(), "stopped")
              .when(F.col("after") > F.col("before"), "grown").when(F.col("after") < F.col("before"), "shrunk").otherwise("steady"))
    change = F.abs(F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0)))
    found = moved.groupBy("market", "week_beg_dt", driver.alias("driver")).agg(
        F.count("publisher_id").alias("publishers"),
        F.coalesce(F.sum("before"), F.lit(0)).cast(MONEY_SUM).alias("igmb_before"), F.coalesce(F.sum("after"), F.lit(0)).cast(MONEY_SUM).alias("igmb_after"),
        F.max_by("publisher_id", F.struct(change, -F.col("publisher_id"))).cast("bigint").alias("top_publisher_id"),
        F.count("before").alias("_before"), F.count("after").alias("_after"))
    week = Window.partitionBy("market", "week_beg_dt")  # six rows at most
    found = found.withColumns({"_before": F.sum("_before").over(week), "_after": F.sum("_after").over(week)})
    return found.where("_before > 0 AND _after > 0").drop("_before", "_after")
