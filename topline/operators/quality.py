"""Data-quality checks on the sources and on the stored daily table.

Each check is an aggregation: duplicates are found by grouping on whole rows (nulls
compare equal), and comparisons of two sides stack both sides and aggregate once per
key instead of joining them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.config import DAILY_KEY, RESTATEMENT_WINDOWS
from topline.functions.dates import Windows, in_windows, utc_date
from topline.operators.periods import with_calendar
from topline.operators.rollups import affiliate_rows, click_contributions, spend_contributions
from topline.operators.sellers import qualifying_segments
from topline.schemas import MONEY_SUM

K = list(DAILY_KEY)
DAILY_MEASURES = ["trans_desktop", "trans_mobile", "igmb_desktop", "igmb_mobile", "spend", "clicks",
                  "irev_desktop", "irev_mobile"]


def repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids on more than one row: ``row_count`` rows forming ``versions`` distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(id_col)
            .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("row_count") > 1))


def dimension_duplicates(accounts: DataFrame, models: DataFrame) -> DataFrame:
    """Publisher ids listed more than once in either publisher dimension."""
    parts = [repeated_ids(df, "publisher_id").select(F.lit(name).alias("source_table"), "publisher_id",
                                                      "row_count", "versions")
             for name, df in (("publisher_accounts", accounts), ("publisher_models", models))]
    return parts[0].unionByName(parts[1])


def duplicate_transaction_lines(txn: DataFrame) -> DataFrame:
    """Transaction lines loaded more than once and the iGMB their extra copies add.

    The repeated (trans_id, item_id) pairs are found first with a narrow aggregation of
    the two ids; only the rows of those pairs are then grouped by whole row, so the wide
    shuffle carries the duplicated lines rather than the whole fact table.
    """
    ids = ["trans_id", "item_id"]
    repeated = (txn.groupBy(*ids).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(*[F.col(c).alias(f"_r_{c}") for c in ids]))
    cond = F.col("trans_id").eqNullSafe(F.col("_r_trans_id")) & F.col("item_id").eqNullSafe(F.col("_r_item_id"))
    candidates = txn.join(repeated, cond, "left_semi")
    per_row = candidates.groupBy(*txn.columns).agg(F.count(F.lit(1)).alias("_n"))
    extra = F.coalesce(F.col("igmb"), F.lit(0)) * (F.col("_n") - 1).cast("decimal(18,0)")
    return (per_row.groupBy("trans_id", "item_id")
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.sum(extra).cast(MONEY_SUM).alias("igmb_extra"))
            .where(F.col("row_count") > 1))


def orphan_seller_transactions(txn: DataFrame, sellers: DataFrame) -> DataFrame:
    """Affiliate rows the B2C rule cannot classify: null, unknown or site-less sellers.

    Lines are first summed per seller, so the seller join sees one row per seller.
    """
    rows = affiliate_rows(txn, windows=None)
    per_seller = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("igmb").alias("_igmb"))
    known = sellers.select("seller_id", "site_id", F.lit(True).alias("_known"))
    keyed = per_seller.join(known, "seller_id", "left")
    reason = (F.when(F.col("seller_id").isNull(), F.lit("null_seller"))
              .when(F.col("_known").isNull(), F.lit("unknown_seller"))
              .when(F.col("site_id").isNull(), F.lit("null_site")))
    tagged = keyed.select(reason.alias("reason"), "_rows", "_igmb").where(F.col("reason").isNotNull())
    return tagged.groupBy("reason").agg(F.sum("_rows").cast("bigint").alias("row_count"),
                                        F.sum("_igmb").cast(MONEY_SUM).alias("igmb"))


def overlapping_segments(segments: DataFrame, open_end: _dt.date = _dt.date(9999, 12, 31)) -> DataFrame:
    """Sellers with two qualifying segment rows sharing a day, and the first such day.

    A sweep over interval edges: +1 on each ``beg_dt``, -1 the day after each ``end_dt``;
    the running sum per seller is the number of rows covering a day.
    """
    every = qualifying_segments(segments)
    qual = every.where(F.col("end_dt") >= F.col("beg_dt"))  # a row that ends before it begins covers no day
    starts = qual.select("seller_id", F.col("beg_dt").alias("day"), F.lit(1).alias("delta"))
    ends = (qual.where(F.col("end_dt") < F.lit(open_end))
            .select("seller_id", F.date_add(F.col("end_dt"), 1).alias("day"), F.lit(-1).alias("delta")))
    edges = starts.unionByName(ends).groupBy("seller_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = (edges.withColumn("covering", F.sum("delta").over(w)).where(F.col("covering") >= 2)
             .groupBy("seller_id").agg(F.min("day").alias("first_overlap_dt")))
    counts = every.groupBy("seller_id").agg(F.count(F.lit(1)).cast("bigint").alias("qualifying_rows"))
    return first.join(counts, "seller_id").select("seller_id", "qualifying_rows", "first_overlap_dt")


def late_arrivals(sources: dict[str, DataFrame], late_days: int = 2) -> DataFrame:
    """Per source and business date: rows, rows loaded ``late_days`` or more days later, and the largest lag."""
    parts = []
    for name, df in sources.items():
        lag = F.datediff(utc_date("load_ts"), F.col("dt"))
        parts.append(df.groupBy("dt").agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.sum(F.when(lag >= late_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        ).select(F.lit(name).alias("source"), "dt", "row_count", "late_rows", "max_lag_days"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def restatement_delta(stored: DataFrame, fresh: DataFrame, as_of: _dt.date,
                      windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Stored against freshly computed daily rows per key inside the windows.

    ``change_kind`` is 'added', 'removed', 'changed' (any daily measure differs) or 'same'.
    Stored rows sharing a key are summed; null key parts compare equal.
    """
    old = stored.where(in_windows("dt", as_of, windows)).select(
        *K, *[F.col(m).alias(f"old_{m}") for m in DAILY_MEASURES], F.lit(1).alias("_old"))
    new = fresh.select(*K, *[F.col(m).alias(f"new_{m}") for m in DAILY_MEASURES], F.lit(1).alias("_new"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*K).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"),
        *[F.sum(f"{side}_{m}").alias(f"{side}_{m}") for side in ("old", "new") for m in DAILY_MEASURES])
    changed = None
    for m in DAILY_MEASURES:
        part = _differs(F.col(f"old_{m}"), F.col(f"new_{m}"))
        changed = part if changed is None else changed | part
    kind = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
            .when(changed, F.lit("changed")).otherwise(F.lit("same")))
    return both.select(
        *K, kind.alias("change_kind"),
        (F.col("old_igmb_desktop") + F.col("old_igmb_mobile")).cast(MONEY_SUM).alias("old_igmb"),
        (F.col("new_igmb_desktop") + F.col("new_igmb_mobile")).cast(MONEY_SUM).alias("new_igmb"),
        F.col("old_spend").cast(MONEY_SUM).alias("old_spend"), F.col("new_spend").cast(MONEY_SUM).alias("new_spend"),
        F.col("old_clicks").cast("bigint").alias("old_clicks"), F.col("new_clicks").cast("bigint").alias("new_clicks"),
    )


def monthly_reconciliation(stored: DataFrame, txn: DataFrame, earnings: DataFrame, clicks: DataFrame,
                           calendar: DataFrame) -> DataFrame:
    """Stored daily totals against those of the raw facts, per programme and calendar month.

    Only sums are compared, so each fact is summed per day and programme as it is read; no line is shuffled.
    """
    sums = [
        stored.select("dt", "program_id", (F.coalesce(F.col("igmb_desktop"), F.lit(0)) + F.coalesce(F.col("igmb_mobile"), F.lit(0)))
                      .alias("stored_igmb"), F.col("spend").alias("stored_spend"), F.col("clicks").alias("stored_clicks")),
        affiliate_rows(txn, windows=None).select("dt", "program_id", F.col("igmb").alias("fresh_igmb")),
        spend_contributions(earnings, None, None).select("dt", "program_id", F.col("spend").alias("fresh_spend")),
        click_contributions(clicks, None, None).select("dt", "program_id", F.col("clicks").alias("fresh_clicks")),
    ]
    both = None
    for rows in sums:
        daily = rows.groupBy("dt", "program_id").agg(*[F.sum(c).alias(c) for c in rows.columns[2:]])
        both = daily if both is None else both.unionByName(daily, allowMissingColumns=True)
    monthly = with_calendar(both, calendar, ["month_id"]).groupBy("program_id", "month_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
          ("stored_igmb", "fresh_igmb", "stored_spend", "fresh_spend", "stored_clicks", "fresh_clicks")])
    return monthly.select(
        "program_id", "month_id",
        F.col("stored_igmb").cast(MONEY_SUM).alias("stored_igmb"), F.col("fresh_igmb").cast(MONEY_SUM).alias("fresh_igmb"),
        (F.col("fresh_igmb") - F.col("stored_igmb")).cast(MONEY_SUM).alias("igmb_diff"),
        F.col("stored_spend").cast(MONEY_SUM).alias("stored_spend"), F.col("fresh_spend").cast(MONEY_SUM).alias("fresh_spend"),
        F.col("stored_clicks").cast("bigint").alias("stored_clicks"), F.col("fresh_clicks").cast("bigint").alias("fresh_clicks"),
    )
