"""Daily rollups of the raw facts per (dt, program_id, publisher_id).

* spend: publisher earnings summed, a null amount counting as zero;
* clicks: valid clicks with a click id, repeated deliveries counted each time;
* device split: distinct transaction lines, iGMB and iREV for desktop and mobile.

The device split is aggregated in two levels, first per transaction line and then
per key. Both levels combine map-side before their shuffle, and the per-line level
spreads a publisher with a large share of the rows over many tasks. This replaces the
row expansion that two conditional distinct counts would otherwise plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topline.config import AFFILIATE_CHANNEL, DAILY_KEY, RESTATEMENT_WINDOWS, VALID_CLICK_REASON
from topline.functions.dates import Windows, in_windows
from topline.functions.predicates import is_mobile, line_key
from topline.schemas import MONEY, MONEY_SUM

K = list(DAILY_KEY)


def _dated(df: DataFrame, as_of: _dt.date | None, windows: Windows) -> DataFrame:
    if windows is None:
        return df
    if as_of is None:
        raise ValueError("as_of is required when windows are given")
    return df.where(in_windows("dt", as_of, windows))


def affiliate_rows(txn: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS,
                   channel: int = AFFILIATE_CHANNEL) -> DataFrame:
    """Transaction lines of the affiliate channel inside the windows (all dates with ``windows=None``)."""
    return _dated(txn.where(F.col("channel_id") == F.lit(channel)), as_of, windows)


def valid_clicks(clicks: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS,
                 reason: int = VALID_CLICK_REASON) -> DataFrame:
    """Clicks with the valid reason code inside the windows."""
    return _dated(clicks.where(F.col("reason_cd") == F.lit(reason)), as_of, windows)


def earnings_rows(earnings: DataFrame, as_of: _dt.date | None = None,
                  windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Earnings rows inside the windows."""
    return _dated(earnings, as_of, windows)


def spend_daily(earnings: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Spend per key: earnings summed with null as zero; repeated rows count each time."""
    return (earnings_rows(earnings, as_of, windows).groupBy(*K)
            .agg(F.sum(F.coalesce(F.col("earnings_usd"), F.lit(0))).cast(MONEY_SUM).alias("spend")))


def clicks_daily(clicks: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Valid clicks per key: rows with a click id, so a key whose ids are all null has 0."""
    return (valid_clicks(clicks, as_of, windows).groupBy(*K)
            .agg(F.count("click_id").alias("clicks")))


def _class_sum(mobile: Column, value: str, for_mobile: bool) -> Column:
    # The other class adds zero, so a sum is null only when every row of the group is
    # of this class and has a null value.
    if for_mobile:
        return F.sum(F.when(mobile, F.col(value)).otherwise(F.lit(0)))
    return F.sum(F.when(mobile, F.lit(0)).otherwise(F.col(value)))


def device_lines(rows: DataFrame, concat_key: bool = False) -> DataFrame:
    """First level of the device split: one row per key and transaction line.

    ``d_line``/``m_line`` are 1 when the line has a desktop/mobile row (null otherwise),
    ``d_row``/``m_row`` flag any row of the class, and the four sums are the line's share
    of the key's iGMB and iREV per class.
    """
    mobile = is_mobile("device_type_id")
    present = F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()
    return rows.groupBy(*K, *line_key(concat_key)).agg(
        F.max(F.when(~mobile & present, F.lit(1))).alias("d_line"),
        F.max(F.when(mobile & present, F.lit(1))).alias("m_line"),
        F.max((~mobile).cast("int")).alias("d_row"),
        F.max(mobile.cast("int")).alias("m_row"),
        _class_sum(mobile, "igmb", False).alias("igmb_desktop"),
        _class_sum(mobile, "igmb", True).alias("igmb_mobile"),
        _class_sum(mobile, "irev", False).alias("irev_desktop"),
        _class_sum(mobile, "irev", True).alias("irev_mobile"),
    )


def device_measures(count_sentinel: bool = False, zero_fill: bool = False) -> list[Column]:
    """Second level of the device split, aggregating ``device_lines`` rows per key.

    With ``count_sentinel`` a class count also counts one extra value whenever the key
    has a row of the other class, as the original warehouse report did.
    """
    trans_d = F.count("d_line")
    trans_m = F.count("m_line")
    if count_sentinel:
        trans_d = trans_d + F.coalesce(F.max("m_row"), F.lit(0))
        trans_m = trans_m + F.coalesce(F.max("d_row"), F.lit(0))

    def money(c: str) -> Column:
        total = F.sum(c)
        if zero_fill:
            total = F.coalesce(total, F.lit(0))
        return total.cast(MONEY_SUM).alias(c)

    return [
        trans_d.cast("bigint").alias("trans_desktop"),
        trans_m.cast("bigint").alias("trans_mobile"),
        money("igmb_desktop"),
        money("igmb_mobile"),
        money("irev_desktop"),
        money("irev_mobile"),
    ]


DEVICE_COLUMNS = ["trans_desktop", "trans_mobile", "igmb_desktop", "igmb_mobile", "irev_desktop", "irev_mobile"]


def device_daily(txn: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS,
                 count_sentinel: bool = False, concat_key: bool = False) -> DataFrame:
    """Transaction lines, iGMB and iREV per key, split into desktop and mobile.

    Counts are distinct (trans_id, item_id) pairs per class. ``count_sentinel=True`` and
    ``concat_key=True`` reproduce the original report's counting.
    """
    lines = device_lines(affiliate_rows(txn, as_of, windows), concat_key)
    return lines.groupBy(*K).agg(*device_measures(count_sentinel)).select(*K, *DEVICE_COLUMNS)


def device_daily_approx(txn: DataFrame, as_of: _dt.date | None = None, windows: Windows = RESTATEMENT_WINDOWS,
                        lg_k: int = 13) -> DataFrame:
    """Device split with HyperLogLog sketch estimates of the line counts, in a single aggregation.

    Sums are exact. Sketches of small groups stay small. With ``lg_k=13`` an estimate stays well within 5 % of the exact count;
    a class without lines counts 0.
    """
    rows = affiliate_rows(txn, as_of, windows)
    mobile = is_mobile("device_type_id")
    present = F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()
    line = F.when(present, F.xxhash64("trans_id", "item_id"))
    return rows.groupBy(*K).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~mobile, line), lg_k)).cast("bigint").alias("trans_desktop"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(mobile, line), lg_k)).cast("bigint").alias("trans_mobile"),
        _class_sum(mobile, "igmb", False).cast(MONEY_SUM).alias("igmb_desktop"),
        _class_sum(mobile, "igmb", True).cast(MONEY_SUM).alias("igmb_mobile"),
        _class_sum(mobile, "irev", False).cast(MONEY_SUM).alias("irev_desktop"),
        _class_sum(mobile, "irev", True).cast(MONEY_SUM).alias("irev_mobile"),
    )


def spend_contributions(earnings: DataFrame, as_of: _dt.date | None, windows: Windows) -> DataFrame:
    """Earnings rows as spend contributions to the daily merge."""
    return earnings_rows(earnings, as_of, windows).select(
        *K, F.coalesce(F.col("earnings_usd"), F.lit(0)).cast(MONEY).alias("spend"))


def click_contributions(clicks: DataFrame, as_of: _dt.date | None, windows: Windows) -> DataFrame:
    """Valid click rows as click-count contributions to the daily merge."""
    return valid_clicks(clicks, as_of, windows).select(
        *K, F.col("click_id").isNotNull().cast("bigint").alias("clicks"))


def line_contributions(txn: DataFrame, as_of: _dt.date | None, windows: Windows, concat_key: bool = False) -> DataFrame:
    """Per-line device aggregates as contributions to the daily merge."""
    return device_lines(affiliate_rows(txn, as_of, windows), concat_key).drop(
        "line", "line_trans_id", "line_item_id")
