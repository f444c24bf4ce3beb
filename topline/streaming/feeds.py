"""Streaming reads of the raw fact feeds and the aggregations kept up to date over them.

A feed is a folder that receives Parquet files in arrival order; all rows count, however
late they arrive, so the aggregations keep no watermark and their state holds one entry
per key (use the RocksDB state store for large key counts). Exact distinct line counts
are kept by a deduplicated branch, which passes each (key, line, device class) once, next
to the branch that adds every row to the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline import schemas
from topline.config import AFFILIATE_CHANNEL, BUSINESS_DESIGNATION, DAILY_KEY, SEGMENT_SITES, VALID_CLICK_REASON
from topline.functions.predicates import is_mobile
from topline.operators.sellers import qualifying_segments
from topline.schemas import MONEY_SUM

K = list(DAILY_KEY)


def read_feed(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a feed folder in arrival order with the feed's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def clicks_updates(clicks: DataFrame) -> DataFrame:
    """Valid clicks with an id per key, over all dates."""
    return (clicks.where(F.col("reason_cd") == F.lit(VALID_CLICK_REASON)).groupBy(*K)
            .agg(F.count("click_id").alias("clicks")))


def spend_updates(earnings: DataFrame) -> DataFrame:
    """Spend per key, null amounts as zero, over all dates."""
    return earnings.groupBy(*K).agg(
        F.sum(F.coalesce(F.col("earnings_usd"), F.lit(0))).cast(MONEY_SUM).alias("spend"))


def _line_parts(rows: DataFrame) -> DataFrame:
    """Every row as a sums contribution, plus each new (key, line, class) as a count contribution."""
    mobile = is_mobile("device_type_id")
    tagged = rows.withColumn("_mobile", mobile)
    zero = F.lit(0)
    sums = tagged.select(
        *K,
        F.when(F.col("_mobile"), zero).otherwise(F.col("igmb")).alias("igmb_desktop"),
        F.when(F.col("_mobile"), F.col("igmb")).otherwise(zero).alias("igmb_mobile"),
        F.when(F.col("_mobile"), zero).otherwise(F.col("irev")).alias("irev_desktop"),
        F.when(F.col("_mobile"), F.col("irev")).otherwise(zero).alias("irev_mobile"),
    )
    present = F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()
    lines = (tagged.where(present).dropDuplicates([*K, "trans_id", "item_id", "_mobile"])
             .select(*K, F.when(~F.col("_mobile"), 1).alias("d_line"), F.when(F.col("_mobile"), 1).alias("m_line")))
    return sums.unionByName(lines, allowMissingColumns=True)


def _device_aggs(zero_fill: bool) -> list:
    def money(c: str):
        total = F.sum(c)
        return (F.coalesce(total, F.lit(0)) if zero_fill else total).cast(MONEY_SUM).alias(c)
    return [F.count("d_line").cast("bigint").alias("trans_desktop"), F.count("m_line").cast("bigint").alias("trans_mobile"),
            money("igmb_desktop"), money("igmb_mobile"), money("irev_desktop"), money("irev_mobile")]


def device_updates(txn: DataFrame) -> DataFrame:
    """Device-split lines and sums per key over affiliate rows of all dates."""
    rows = txn.where(F.col("channel_id") == F.lit(AFFILIATE_CHANNEL))
    return _line_parts(rows).groupBy(*K).agg(*_device_aggs(zero_fill=False))


def b2c_intervals(sellers: DataFrame, segments: DataFrame, sites: tuple[int, ...] = SEGMENT_SITES,
                  designation: int = BUSINESS_DESIGNATION) -> DataFrame:
    """Static validity intervals during which a seller is a business seller."""
    site = F.col("site_id")
    by_segment = (sellers.where(site.isin(*sites)).select("seller_id")
                  .join(qualifying_segments(segments).select("seller_id", "beg_dt", "end_dt"), "seller_id"))
    by_designation = (sellers.where(site.isNotNull() & ~site.isin(*sites) & (F.col("designation_id") == designation))
                      .select("seller_id", F.lit("0001-01-01").cast("date").alias("beg_dt"),
                              F.lit("9999-12-31").cast("date").alias("end_dt")))
    return by_segment.unionByName(by_designation).withColumnRenamed("seller_id", "_b2c_seller_id")


def b2c_updates(txn: DataFrame, sellers: DataFrame, segments: DataFrame) -> DataFrame:
    """B2C lines, iGMB and iREV per key: the feed semi-joined to the static B2C intervals."""
    intervals = b2c_intervals(sellers, segments)
    rows = txn.where(F.col("channel_id") == F.lit(AFFILIATE_CHANNEL))
    cond = (F.col("seller_id") == F.col("_b2c_seller_id")) & F.col("dt").between(F.col("beg_dt"), F.col("end_dt"))
    b2c = rows.join(intervals, cond, "left_semi")
    present = F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()
    sums = b2c.select(*K, "igmb", "irev")
    lines = (b2c.where(present).dropDuplicates([*K, "trans_id", "item_id"]).select(*K, F.lit(1).alias("line")))
    return (sums.unionByName(lines, allowMissingColumns=True).groupBy(*K)
            .agg(F.sum("igmb").cast(MONEY_SUM).alias("igmb"), F.sum("irev").cast(MONEY_SUM).alias("irev"),
                 F.count("line").cast("bigint").alias("trans")))


def publisher_daily_updates(txn: DataFrame, earnings: DataFrame, clicks: DataFrame) -> DataFrame:
    """Zero-filled daily publisher rows over all three feeds, one row per key however the feeds interleave."""
    click_part = (clicks.where(F.col("reason_cd") == F.lit(VALID_CLICK_REASON))
                  .select(*K, F.col("click_id").isNotNull().cast("bigint").alias("clicks")))
    spend_part = earnings.select(*K, F.coalesce(F.col("earnings_usd"), F.lit(0)).cast("decimal(18,2)").alias("spend"))
    line_part = _line_parts(txn.where(F.col("channel_id") == F.lit(AFFILIATE_CHANNEL)))
    stacked = (line_part.unionByName(spend_part, allowMissingColumns=True)
               .unionByName(click_part, allowMissingColumns=True))
    return stacked.groupBy(*K).agg(
        *_device_aggs(zero_fill=True),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
    )


def freshness_updates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Latest business date and rows read per feed."""
    stacked = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("source"), "dt")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("source").agg(F.max("dt").alias("latest_dt"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
