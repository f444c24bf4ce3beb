"""Business (B2C) seller classification against a point-in-time segment history.

A transaction line is B2C when its seller exists and either sits on a segment-checked
site (0, 100, 15) with a qualifying segment row valid on the line's date, or sits on
another known site with the business designation.

Transactions are first reduced to the distinct (seller_id, dt) pairs they touch. Only
those pairs meet the seller table and the interval join to the segment history, so the
range join works on a small input and a seller with a large share of all lines
collapses to one row per day. The lines then meet the classified pairs through an
equi-join on (seller_id, dt), which spreads even a hot seller over its days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topline.config import BUSINESS_DESIGNATION, DAILY_KEY, RESTATEMENT_WINDOWS, SEGMENT_SITES
from topline.functions.dates import Windows
from topline.functions.predicates import is_qualifying_segment
from topline.operators.rollups import affiliate_rows
from topline.schemas import MONEY_SUM

K = list(DAILY_KEY)
B2C_COLUMNS = ["program_id", "publisher_id", "dt", "igmb", "irev", "trans"]


def qualifying_segments(segments: DataFrame) -> DataFrame:
    """Segment rows that qualify a seller on the segment-checked sites, unchanged."""
    return segments.where(is_qualifying_segment("group_cd", "segment_cd"))


def segment_interval_join(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Left point-in-time join: each row meets every qualifying segment row of its seller
    valid on its date (``beg_dt <= dt <= end_dt``), or one null match.

    Only the distinct (seller_id, dt) pairs of ``rows`` meet the history. The rows then join the matches on
    both columns, so a seller with many rows spreads over its days, and so do rows without a seller,
    which match nothing.
    """
    qual = qualifying_segments(segments).select(
        F.col("seller_id").alias("_seg_seller_id"), "beg_dt", "end_dt", "group_cd", "segment_cd")
    valid = (F.col("seller_id") == F.col("_seg_seller_id")) & F.col("dt").between(F.col("beg_dt"), F.col("end_dt"))
    found = seller_days(rows).join(qual, valid).drop("_seg_seller_id")
    return rows.join(found, ["seller_id", "dt"], "left").select(*rows.columns, "beg_dt", "end_dt", "group_cd", "segment_cd")


def seller_days(rows: DataFrame) -> DataFrame:
    """Distinct (seller_id, dt) pairs of rows that name a seller."""
    return rows.where(F.col("seller_id").isNotNull()).select("seller_id", "dt").distinct()


def classify_seller_days(days: DataFrame, sellers: DataFrame, segments: DataFrame,
                         sites: tuple[int, ...] = SEGMENT_SITES, designation: int = BUSINESS_DESIGNATION) -> DataFrame:
    """Classify (seller_id, dt) pairs.

    Returns ``seller_id, dt, site_id, designation_id, segment_matches, is_b2c, reason``:
    ``segment_matches`` counts qualifying segment rows valid on the date (any site);
    ``reason`` is 'segment' or 'designation' for the B2C branch that holds, else
    'private' for a known seller with a site and 'unknown' otherwise.
    """
    qual = qualifying_segments(segments).select(F.col("seller_id").alias("_seg_seller_id"), "beg_dt", "end_dt")
    known = days.join(sellers.select("seller_id", "site_id", "designation_id"), "seller_id", "left")
    cond = (F.col("seller_id") == F.col("_seg_seller_id")) & F.col("dt").between(F.col("beg_dt"), F.col("end_dt"))
    # Both joins are keyed on seller_id, so they share one partitioning, and the count
    # below groups within it without a further shuffle.
    matched = (known.join(qual, cond, "left")
               .groupBy("seller_id", "dt", "site_id", "designation_id")
               .agg(F.count("_seg_seller_id").alias("segment_matches")))
    site = F.col("site_id")
    listed = site.isin(*sites)
    by_segment = F.coalesce(listed & (F.col("segment_matches") > 0), F.lit(False))
    by_designation = F.coalesce(site.isNotNull() & ~listed & (F.col("designation_id") == F.lit(designation)), F.lit(False))
    reason = (F.when(by_segment, F.lit("segment")).when(by_designation, F.lit("designation"))
              .when(site.isNotNull(), F.lit("private")).otherwise(F.lit("unknown")))
    return matched.select("seller_id", "dt", "site_id", "designation_id", "segment_matches",
                          (by_segment | by_designation).alias("is_b2c"), reason.alias("reason"))


def b2c_seller_days(txn: DataFrame, sellers: DataFrame, segments: DataFrame, as_of: _dt.date | None = None,
                    windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Every seller active on a window date in the affiliate channel, classified."""
    days = seller_days(affiliate_rows(txn, as_of, windows))
    return classify_seller_days(days, sellers, segments).select("seller_id", "dt", "is_b2c", "reason")


def b2c_rows(rows: DataFrame, sellers: DataFrame, segments: DataFrame, fan_out: bool = False) -> DataFrame:
    """The B2C rows among ``rows``, each exactly as often as it occurs.

    With ``fan_out=True`` a ``weight`` column holds max(1, matching segment rows), the
    number of times the original report counted the row in its sums.
    """
    classes = classify_seller_days(seller_days(rows), sellers, segments).where(F.col("is_b2c"))
    if not fan_out:
        return rows.join(classes.select("seller_id", "dt"), ["seller_id", "dt"], "left_semi").select(*rows.columns)
    weights = classes.select("seller_id", "dt", F.greatest(F.col("segment_matches"), F.lit(1)).alias("weight"))
    # One classified row per (seller_id, dt), so the inner join never repeats a row.
    return rows.join(weights, ["seller_id", "dt"], "inner").select(*rows.columns, "weight")


def b2c_transactions(txn: DataFrame, sellers: DataFrame, segments: DataFrame, as_of: _dt.date | None = None,
                     windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Affiliate transaction rows inside the windows that belong to B2C sellers."""
    return b2c_rows(affiliate_rows(txn, as_of, windows), sellers, segments)


def b2c_daily(txn: DataFrame, sellers: DataFrame, segments: DataFrame, as_of: _dt.date | None = None,
              windows: Windows = RESTATEMENT_WINDOWS, fan_out: bool = False, concat_key: bool = False) -> DataFrame:
    """Distinct transaction lines, iGMB and iREV of B2C sellers per key.

    ``fan_out=True`` counts a row in the sums once per matching segment row and
    ``concat_key=True`` counts lines by their run-together ids, as the original report did.
    """
    rows = b2c_rows(affiliate_rows(txn, as_of, windows), sellers, segments, fan_out=fan_out)
    if concat_key:
        line = F.count_distinct(F.concat(F.col("trans_id").cast("string"), F.col("item_id").cast("string")))
    else:
        line = F.count_distinct("trans_id", "item_id")
    if fan_out:
        weight = F.col("weight").cast("decimal(10,0)")
        igmb, irev = F.sum(F.col("igmb") * weight), F.sum(F.col("irev") * weight)
    else:
        igmb, irev = F.sum("igmb"), F.sum("irev")
    return rows.groupBy(*K).agg(
        igmb.cast(MONEY_SUM).alias("igmb"), irev.cast(MONEY_SUM).alias("irev"),
        line.cast("bigint").alias("trans"),
    ).select(*B2C_COLUMNS)


def flag_b2c(rows: DataFrame, sellers: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``is_b2c`` to every row; rows without a seller are not B2C. The date in the key spreads them."""
    classes = classify_seller_days(seller_days(rows), sellers, segments).select("seller_id", "dt", "is_b2c")
    flagged = rows.join(classes, ["seller_id", "dt"], "left")
    return flagged.select(*rows.columns, F.coalesce(F.col("is_b2c"), F.lit(False)).alias("is_b2c"))


def b2c_reason_mix(txn: DataFrame, sellers: DataFrame, segments: DataFrame, markets: DataFrame) -> DataFrame:
    """B2C iGMB per market and month, split by the branch that made the seller B2C, with each branch's share.

    Lines are summed per seller, day and programme before they meet the classes, and per programme and month
    before they meet the markets.
    """
    sums = (affiliate_rows(txn, windows=None).where(F.col("seller_id").isNotNull())
            .groupBy("seller_id", "dt", "program_id").agg(F.sum("igmb").alias("igmb")))
    classes = classify_seller_days(seller_days(sums), sellers, segments).where("is_b2c").select("seller_id", "dt", "reason")
    month = (F.year("dt") * 100 + F.month("dt")).cast("int").alias("month_id")
    monthly = sums.join(classes, ["seller_id", "dt"]).groupBy("program_id", month, "reason").agg(F.sum("igmb").alias("igmb"))
    mix = (monthly.join(F.broadcast(markets.select("market", "program_id").distinct()), "program_id")
           .groupBy("market", "month_id", "reason").agg(F.coalesce(F.sum("igmb"), F.lit(0)).cast(MONEY_SUM).alias("igmb")))
    total = F.sum("igmb").over(Window.partitionBy("market", "month_id"))
    return mix.withColumn("igmb_share", F.when(total != 0, F.col("igmb").cast("double") / total.cast("double")))
