"""The weekly report: each market's leading publishers, their latest full week beside earlier weeks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.config import MARKETS, TOP_N
from topline.functions.dates import as_date, window_id
from topline.operators.freshness import freshness_gate, source_freshness
from topline.operators.merge import publisher_daily
from topline.operators.ranking import market_report, publisher_quarter_totals
from topline.operators.sellers import b2c_daily
from topline.schemas import WEEKLY_TOP
from topline.sources.store import VersionedTable
from topline.sources.tables import Tables

#: Weeks between each period and the latest full week; 13 and 52 weeks keep the weekdays in line.
PERIODS: Mapping[str, int] = {"latest": 0, "week_ago": 1, "quarter_ago": 13, "year_ago": 52}
MEASURES = ["igmb", "trans", "spend", "clicks", "b2c_igmb"]


def period_windows(as_of: _dt.date, periods: Mapping[str, int] = PERIODS) -> list[tuple[int, int]]:
    """(nearest, farthest) days back of each period's Sunday-to-Saturday week; the latest ended before ``as_of``."""
    saturday = (as_date(as_of).weekday() + 1) % 7 + 1
    return [(saturday + 7 * weeks, saturday + 7 * weeks + 6) for weeks in periods.values()]


def weekly_top(sources: Tables, perf: DataFrame, as_of: _dt.date, markets: Sequence[str] = MARKETS, n: int = TOP_N,
               periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """One row per leading publisher of a market and period; a publisher idle in a period has zeros.

    Only the dates of the periods are read from the facts. Measures are summed per programme and publisher
    before they meet the markets, and a publisher listed under several labels carries its full measures in each.
    """
    windows = period_windows(as_of, periods)
    leaders = market_report(publisher_quarter_totals(perf, sources.publisher_accounts, sources.publisher_models,
                                                     sources.retail_calendar, as_of), sources.market_programs, n=n, only=markets)
    daily = publisher_daily(sources.txn_fact, sources.publisher_earnings, sources.click_fact, as_of, windows).select(
        "dt", "program_id", "publisher_id", (F.col("igmb_desktop") + F.col("igmb_mobile")).alias("igmb"),
        (F.col("trans_desktop") + F.col("trans_mobile")).alias("trans"), "spend", "clicks")
    b2c = b2c_daily(sources.txn_fact, sources.seller_accounts, sources.seller_segment_hist, as_of, windows).select(
        "dt", "program_id", "publisher_id", F.col("igmb").alias("b2c_igmb"))
    names = F.array(*[F.lit(name) for name in periods])
    weeks = (daily.unionByName(b2c, allowMissingColumns=True)
             .withColumn("period", F.element_at(names, window_id("dt", as_of, windows)))
             .groupBy("program_id", "publisher_id", "period").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    pairs = sources.market_programs.select("market", "program_id").distinct()
    weeks = (weeks.join(F.broadcast(pairs), "program_id")
             .groupBy("market", "publisher_id", "period").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    rows = leaders.drop("igmb", "end_dt").withColumn("period", F.explode(names)).join(weeks, ["market", "publisher_id", "period"], "left")
    return rows.select([F.coalesce(f.name, F.lit(0)).cast(f.dataType).alias(f.name) if f.name in MEASURES else F.col(f.name)
                        for f in WEEKLY_TOP])


def publish_weekly_top(sources: Tables, perf: DataFrame, extracts_path: str, as_of: _dt.date,
                       markets: Sequence[str] = MARKETS, require: str = "any") -> DataFrame:
    """Write the report of each market once the sources are fresh enough, and return the rows written.

    A closed gate writes nothing and returns no rows; earlier extracts stay. Otherwise one commit replaces the
    extracts of all ``markets``, so none keeps rows of an earlier report.
    """
    facts = {"txn_fact": sources.txn_fact, "publisher_earnings": sources.publisher_earnings, "click_fact": sources.click_fact}
    if not freshness_gate(source_freshness(facts, as_of), as_of, require=require).first()["ready"]:
        return sources.spark.createDataFrame([], WEEKLY_TOP)
    extracts = VersionedTable(sources.spark, extracts_path, WEEKLY_TOP, "market")
    extracts.replace(weekly_top(sources, perf, as_of, markets), markets)
    return extracts.read().where(F.col("market").isin(*markets))
