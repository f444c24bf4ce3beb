"""Zero-filled merge of the daily rollups into one row per (dt, program_id, publisher_id).

Instead of chaining full outer joins of the three rollups, the contributions of every
source are stacked with ``unionByName`` and aggregated once per key: one shuffle for
the merge, with map-side combining, and no join at all. Grouping treats null key parts
as equal, so every key gives one row.

``null_keys="separate"`` reproduces a merge by equality joins, where a key with a null
part never matches: such a key gives one row per source holding it, zero-filled, and
rows identical in every column appear once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topline.config import DAILY_KEY, RESTATEMENT_WINDOWS
from topline.functions.dates import Windows
from topline.functions.predicates import key_has_null
from topline.operators.rollups import (
    click_contributions,
    device_measures,
    line_contributions,
    spend_contributions,
)
from topline.schemas import DAILY_COLUMNS, MONEY_SUM

K = list(DAILY_KEY)
_SOURCE = "_source"


def merge_daily(parts: Mapping[str, DataFrame], null_keys: str = "match", count_sentinel: bool = False,
                irev_from_igmb: bool = False) -> DataFrame:
    """Merge source contributions into the zero-filled daily layout.

    ``parts`` maps a source name to rows carrying the daily key and any of ``spend``,
    ``clicks`` or the per-line device columns of :func:`topline.operators.rollups.device_lines`.
    """
    if null_keys not in ("match", "separate"):
        raise ValueError("null_keys must be 'match' or 'separate'")
    stacked = None
    for name, part in parts.items():
        tagged = part
        if null_keys == "separate":
            tagged = part.withColumn(_SOURCE, F.when(key_has_null(K), F.lit(name)))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    for col, kind in (("spend", "decimal(18,2)"), ("clicks", "bigint"), ("d_line", "int"), ("m_line", "int"),
                      ("d_row", "int"), ("m_row", "int"), ("igmb_desktop", "decimal(28,2)"),
                      ("igmb_mobile", "decimal(28,2)"), ("irev_desktop", "decimal(28,2)"),
                      ("irev_mobile", "decimal(28,2)")):
        if col not in stacked.columns:
            stacked = stacked.withColumn(col, F.lit(None).cast(kind))
    group = K + ([_SOURCE] if null_keys == "separate" else [])
    merged = stacked.groupBy(*group).agg(
        *device_measures(count_sentinel, zero_fill=True),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
    )
    if irev_from_igmb:
        merged = merged.withColumn("irev_desktop", F.col("igmb_desktop")).withColumn("irev_mobile", F.col("igmb_mobile"))
    merged = merged.select(*DAILY_COLUMNS)
    if null_keys == "separate":
        # Only null-part keys can repeat a row; the aggregate is small, so all of it may pass.
        merged = merged.distinct()
    return merged


def publisher_daily(txn: DataFrame, earnings: DataFrame, clicks: DataFrame, as_of: _dt.date | None = None,
                    windows: Windows = RESTATEMENT_WINDOWS, compat: bool = False) -> DataFrame:
    """One zero-filled row per key found in spend, valid clicks or affiliate transactions.

    ``compat=True`` reproduces the original stored numbers: iREV columns carry iGMB,
    device counts include the other class's sentinel, and null-part keys never match.
    """
    parts = {
        "spend": spend_contributions(earnings, as_of, windows),
        "clicks": click_contributions(clicks, as_of, windows),
        "device": line_contributions(txn, as_of, windows, concat_key=compat),
    }
    return merge_daily(parts, null_keys="separate" if compat else "match", count_sentinel=compat,
                       irev_from_igmb=compat)


def merge_clicks_spend(clicks: DataFrame, earnings: DataFrame, as_of: _dt.date | None = None,
                       windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Full merge of valid clicks and spend per key, zero-filled; null-part keys never match."""
    parts = {"clicks": click_contributions(clicks, as_of, windows),
             "spend": spend_contributions(earnings, as_of, windows)}
    return merge_daily(parts, null_keys="separate").select(*K, "spend", "clicks")


def merge_spend_device(earnings: DataFrame, txn: DataFrame, as_of: _dt.date | None = None,
                       windows: Windows = RESTATEMENT_WINDOWS) -> DataFrame:
    """Full merge of spend and the device split per key, zero-filled, with real iREV."""
    parts = {"spend": spend_contributions(earnings, as_of, windows),
             "device": line_contributions(txn, as_of, windows)}
    cols: list[str | Column] = [*K, "trans_desktop", "trans_mobile", "igmb_desktop", "igmb_mobile", "spend",
                                "irev_desktop", "irev_mobile"]
    return merge_daily(parts, null_keys="separate").select(*cols)
