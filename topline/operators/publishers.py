"""What publishers are paid for without a sale or click behind it, and how long newly won ones stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.config import UNATTRIBUTED_PUBLISHER
from topline.operators.rollups import affiliate_rows, valid_clicks
from topline.schemas import MONEY_SUM


def month_id(day: str | Column) -> Column:
    """The calendar month of a date as yyyymm."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def unbacked_spend(earnings: DataFrame, txn: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sales commission of months without an affiliate sale and click pay of months without a valid click.

    An earning counts once, however often it was loaded. Pay, sales and clicks are reduced to a row per month, programme,
    publisher and kind and then meet in one aggregation, in which null publishers are equal; no fact row is joined.
    """
    key = ["month_id", "program_id", "publisher_id", "earning_type"]
    paid = earnings.where(F.col("earning_type").isin("CPA", "CPC")).groupBy("earning_id").agg(
        *[F.first(c).alias(c) for c in ("dt", "program_id", "publisher_id", "earning_type", "earnings_usd")])
    paid = paid.withColumn("month_id", month_id("dt")).groupBy(*key).agg(F.count(F.lit(1)).alias("earnings"), F.sum("earnings_usd").alias("spend"))
    backed = [rows.select(month_id("dt").alias("month_id"), "program_id", "publisher_id", F.lit(kind).alias("earning_type"), F.lit(True).alias("backed")).distinct()
              for rows, kind in ((affiliate_rows(txn, windows=None), "CPA"), (valid_clicks(clicks, windows=None), "CPC"))]
    both = paid.unionByName(backed[0], allowMissingColumns=True).unionByName(backed[1], allowMissingColumns=True)
    found = both.groupBy(*key).agg(F.sum("earnings").alias("earnings"), F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"), F.max("backed").alias("backed"))
    return found.where(F.col("backed").isNull()).drop("backed")


def publisher_retention(txn: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market and month of first sale: how many publishers still sell in each later month, and for how much.

    Sales are summed per programme, publisher and month before they meet the markets. Every cohort has a row for each
    month up to the latest one of any market, also where nobody sold.
    """
    rows = affiliate_rows(txn, windows=None).where(F.col("publisher_id") != UNATTRIBUTED_PUBLISHER)
    month = (F.year("dt") * 12 + F.month("dt") - 1).alias("month")
    sums = rows.groupBy("program_id", "publisher_id", month).agg(F.sum("igmb").alias("igmb"))
    sums = sums.join(F.broadcast(markets.select("market", "program_id").distinct()), "program_id").groupBy("market", "publisher_id", "month").agg(F.sum("igmb").alias("igmb"))
    first = sums.groupBy("market", "publisher_id").agg(F.min("month").alias("cohort"))
    sold = sums.join(first, ["market", "publisher_id"]).groupBy("market", "cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("igmb").alias("igmb"))
    last = F.max("month").over(Window.partitionBy(F.lit(0)))  # over a row per market and pair of months
    cohorts = sold.withColumn("last", last).where("month = cohort").select("market", "cohort", "last", F.col("active").alias("publishers"))
    months = cohorts.select("market", "cohort", "publishers", F.explode(F.sequence("cohort", "last")).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return months.join(sold, ["market", "cohort", "month"], "left").select(
        "market", (F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1).cast("int").alias("cohort_month_id"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "publishers", active.alias("active"), (active / F.col("publishers")).alias("active_share"), F.coalesce("igmb", F.lit(0)).cast(MONEY_SUM).alias("igmb"))
