"""Named report queries over a folder of source tables.

Each function takes a session and the folder holding the tables (``{root}/{name}.parquet``)
and returns a lazy DataFrame. The run date is the weekly run of 2018-02-26, the last
run the shipped data was prepared for; the operators in :mod:`topline.operators` take
any run date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from topline.config import RESTATEMENT_WINDOWS
from topline.operators import freshness, merge, periods, publishers, quality, ranking, reports, rollups, run_log, sellers
from topline.plans.weekly_report import publish_weekly_top
from topline.session import scratch_dir
from topline.sources.tables import Tables

RUN_DATE = _dt.date(2018, 2, 26)
WINDOWS = RESTATEMENT_WINDOWS


def _facts(t: Tables) -> dict[str, DataFrame]:
    return {"txn_fact": t.txn_fact, "publisher_earnings": t.publisher_earnings, "click_fact": t.click_fact}


# -- freshness and windows ------------------------------------------------------------

def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest loaded date, lag and staleness of each raw fact source."""
    return freshness.source_freshness(_facts(Tables(spark, root)), RUN_DATE)


def freshness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Publication gate: not ready only when every source is stale."""
    return freshness.freshness_gate(source_freshness(spark, root), RUN_DATE, require="any")


def freshness_gate_all(spark: SparkSession, root: str) -> DataFrame:
    """Strict publication gate: ready only when no source is stale."""
    return freshness.freshness_gate(source_freshness(spark, root), RUN_DATE, require="all")


def restatement_windows(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates the weekly run restates."""
    return periods.restatement_windows(Tables(spark, root).retail_calendar, RUN_DATE, WINDOWS)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late-loaded rows per source and business date."""
    t = Tables(spark, root)
    return quality.late_arrivals({"txn_fact": t.txn_fact, "publisher_earnings": t.publisher_earnings})


# -- daily rollups and merges -----------------------------------------------------------

def spend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Publisher spend per key inside the windows."""
    return rollups.spend_daily(Tables(spark, root).publisher_earnings, RUN_DATE, WINDOWS)


def clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per key inside the windows."""
    return rollups.clicks_daily(Tables(spark, root).click_fact, RUN_DATE, WINDOWS)


def device_daily(spark: SparkSession, root: str) -> DataFrame:
    """Device-split transaction lines, iGMB and iREV per key inside the windows."""
    return rollups.device_daily(Tables(spark, root).txn_fact, RUN_DATE, WINDOWS)


def device_daily_compat(spark: SparkSession, root: str) -> DataFrame:
    """Device split with the original report's sentinel counting."""
    return rollups.device_daily(Tables(spark, root).txn_fact, RUN_DATE, WINDOWS, count_sentinel=True,
                                concat_key=True)


def device_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Device split with estimated line counts in one aggregation."""
    return rollups.device_daily_approx(Tables(spark, root).txn_fact, RUN_DATE, WINDOWS)


def publisher_daily(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled daily publisher rows inside the windows."""
    t = Tables(spark, root)
    return merge.publisher_daily(t.txn_fact, t.publisher_earnings, t.click_fact, RUN_DATE, WINDOWS)


def publisher_daily_compat(spark: SparkSession, root: str) -> DataFrame:
    """Daily publisher rows as the original report stored them."""
    t = Tables(spark, root)
    return merge.publisher_daily(t.txn_fact, t.publisher_earnings, t.click_fact, RUN_DATE, WINDOWS, compat=True)


def merge_clicks_spend(spark: SparkSession, root: str) -> DataFrame:
    """Full merge of valid clicks and spend per key."""
    t = Tables(spark, root)
    return merge.merge_clicks_spend(t.click_fact, t.publisher_earnings, RUN_DATE, WINDOWS)


def merge_spend_device(spark: SparkSession, root: str) -> DataFrame:
    """Full merge of spend and the device split per key."""
    t = Tables(spark, root)
    return merge.merge_spend_device(t.publisher_earnings, t.txn_fact, RUN_DATE, WINDOWS)


def restatement_delta(spark: SparkSession, root: str) -> DataFrame:
    """What the weekly restatement changes in the stored daily table."""
    t = Tables(spark, root)
    fresh = merge.publisher_daily(t.txn_fact, t.publisher_earnings, t.click_fact, RUN_DATE, WINDOWS)
    return quality.restatement_delta(t.publisher_perf, fresh, RUN_DATE, WINDOWS)


def monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily table against a full recomputation, per programme and month."""
    t = Tables(spark, root)
    return quality.monthly_reconciliation(t.publisher_perf, t.txn_fact, t.publisher_earnings, t.click_fact, t.retail_calendar)


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Recent 41 days against the same spans a quarter and a year earlier."""
    t = Tables(spark, root)
    daily = merge.publisher_daily(t.txn_fact, t.publisher_earnings, t.click_fact, RUN_DATE, WINDOWS)
    return reports.period_comparison(daily, RUN_DATE, WINDOWS)


# -- sellers ------------------------------------------------------------------------------

def qualifying_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment rows that qualify a seller as a business seller."""
    return sellers.qualifying_segments(Tables(spark, root).seller_segment_hist)


def segment_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time join of affiliate rows to the qualifying segment rows of their seller."""
    t = Tables(spark, root)
    return sellers.segment_interval_join(rollups.affiliate_rows(t.txn_fact, RUN_DATE, WINDOWS), t.seller_segment_hist)


def b2c_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate rows inside the windows that belong to B2C sellers."""
    t = Tables(spark, root)
    return sellers.b2c_transactions(t.txn_fact, t.seller_accounts, t.seller_segment_hist, RUN_DATE, WINDOWS)


def b2c_seller_days(spark: SparkSession, root: str) -> DataFrame:
    """Sellers active on window dates, classified as business or not."""
    t = Tables(spark, root)
    return sellers.b2c_seller_days(t.txn_fact, t.seller_accounts, t.seller_segment_hist, RUN_DATE, WINDOWS)


def b2c_daily(spark: SparkSession, root: str) -> DataFrame:
    """B2C lines, iGMB and iREV per key inside the windows."""
    t = Tables(spark, root)
    return sellers.b2c_daily(t.txn_fact, t.seller_accounts, t.seller_segment_hist, RUN_DATE, WINDOWS)


def b2c_daily_compat(spark: SparkSession, root: str) -> DataFrame:
    """B2C rollup with the original report's segment fan-out and run-together line key."""
    t = Tables(spark, root)
    return sellers.b2c_daily(t.txn_fact, t.seller_accounts, t.seller_segment_hist, RUN_DATE, WINDOWS,
                             fan_out=True, concat_key=True)


def orphan_seller_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate rows whose seller the B2C rule cannot place."""
    t = Tables(spark, root)
    return quality.orphan_seller_transactions(t.txn_fact, t.seller_accounts)


def overlapping_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose qualifying segment rows overlap in time."""
    return quality.overlapping_segments(Tables(spark, root).seller_segment_hist)


def b2c_share_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """B2C share of each publisher's affiliate iGMB per quarter."""
    t = Tables(spark, root)
    return reports.b2c_share_quarterly(t.txn_fact, t.seller_accounts, t.seller_segment_hist, t.retail_calendar)


# -- data quality --------------------------------------------------------------------------

def dimension_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Publisher ids listed more than once in the publisher dimensions."""
    t = Tables(spark, root)
    return quality.dimension_duplicates(t.publisher_accounts, t.publisher_models)


def duplicate_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines loaded more than once."""
    return quality.duplicate_transaction_lines(Tables(spark, root).txn_fact)


# -- quarterly ranking -------------------------------------------------------------------

def latest_data_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest performance date within the ten-day lookback."""
    return periods.data_date(Tables(spark, root).publisher_perf, RUN_DATE)


def previous_quarter(spark: SparkSession, root: str) -> DataFrame:
    """The quarter before the one holding the latest performance date."""
    t = Tables(spark, root)
    return ranking.previous_quarter_of(t.publisher_perf, t.retail_calendar, RUN_DATE)


def publisher_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Labelled previous-quarter totals before ranking."""
    t = Tables(spark, root)
    return ranking.publisher_quarter_totals(t.publisher_perf, t.publisher_accounts, t.publisher_models,
                                            t.retail_calendar, RUN_DATE)


def publisher_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled publisher ranked within its programme."""
    t = Tables(spark, root)
    return ranking.publisher_ranking(t.publisher_perf, t.publisher_accounts, t.publisher_models,
                                     t.retail_calendar, RUN_DATE)


def top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """The 125 leading publishers of each programme."""
    return ranking.top_publishers(publisher_quarter_totals(spark, root))


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """The 125 leading publishers of each report market."""
    return ranking.market_report(publisher_quarter_totals(spark, root), Tables(spark, root).market_programs)


def ranking_history(spark: SparkSession, root: str) -> DataFrame:
    """Publisher ranking of every quarter with performance data."""
    t = Tables(spark, root)
    return ranking.ranking_history(t.publisher_perf, t.publisher_accounts, t.publisher_models, t.retail_calendar)


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-over-quarter rank change of the ranked publishers."""
    t = Tables(spark, root)
    return ranking.rank_movement(t.publisher_perf, t.publisher_accounts, t.publisher_models,
                                 t.retail_calendar, RUN_DATE)


def ranking_stale(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored ranking must be rebuilt."""
    t = Tables(spark, root)
    prev = ranking.previous_quarter_of(t.publisher_perf, t.retail_calendar, RUN_DATE)
    return freshness.ranking_stale(prev, t.report_control)


def report_due(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ranking report is due."""
    t = Tables(spark, root)
    return freshness.report_due(t.publisher_perf, t.report_control, RUN_DATE)


def next_due_date(spark: SparkSession, root: str) -> DataFrame:
    """Next report watermark: the Saturday ending the retail week after the data date."""
    t = Tables(spark, root)
    return periods.next_due_date(t.retail_calendar, periods.data_date(t.publisher_perf, RUN_DATE))


# -- reports -------------------------------------------------------------------------------

def publisher_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Retail-week rollup of the stored daily table."""
    t = Tables(spark, root)
    return reports.publisher_weekly(t.publisher_perf, t.retail_calendar)


def market_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Retail-week totals per report market."""
    t = Tables(spark, root)
    return reports.market_weekly_totals(t.publisher_perf, t.retail_calendar, t.market_programs)


def publisher_quarterly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly totals with cost per click and iGMB per spend."""
    t = Tables(spark, root)
    return reports.publisher_quarterly_kpis(t.publisher_perf, t.retail_calendar)


def device_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Mobile share per programme and retail week."""
    t = Tables(spark, root)
    return reports.device_mix_weekly(t.publisher_perf, t.retail_calendar)


def unattributed_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of affiliate iGMB credited to no publisher."""
    t = Tables(spark, root)
    return reports.unattributed_share(t.txn_fact, t.retail_calendar)


def publisher_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last activity and counts per publisher."""
    return reports.publisher_activity_span(Tables(spark, root).txn_fact)


def distinct_sellers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sellers per quarter and publisher."""
    t = Tables(spark, root)
    return reports.distinct_sellers_approx(t.txn_fact, t.retail_calendar)


# -- late data and labels over time ----------------------------------------------------------

def restatement_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Business dates with late rows that no weekly run has restated."""
    t = Tables(spark, root)
    return run_log.restatement_gaps(t.txn_fact, t.publisher_earnings, t.refresh_runs, RUN_DATE, WINDOWS)


def first_report_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How much of each week's iGMB had arrived when the week was first reported."""
    t = Tables(spark, root)
    return run_log.first_report_accuracy(t.txn_fact, t.refresh_runs, t.retail_calendar)


def b2c_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """B2C iGMB per market and month by the rule's branch."""
    t = Tables(spark, root)
    return sellers.b2c_reason_mix(t.txn_fact, t.seller_accounts, t.seller_segment_hist, t.market_programs)


def publisher_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ranked publishers whose business-model label changed from one quarter to the next."""
    t = Tables(spark, root)
    return ranking.label_changes(t.publisher_perf, t.publisher_accounts, t.publisher_model_log, t.retail_calendar)


def weekly_top_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the weekly report to a folder of its own and return its rows."""
    t = Tables(spark, root)
    return publish_weekly_top(t, t.publisher_perf, scratch_dir(spark, "weekly_top_report"), RUN_DATE)


def unbacked_spend(spark: SparkSession, root: str) -> DataFrame:
    """Publisher pay that no sale or click of the same month backs."""
    t = Tables(spark, root)
    return publishers.unbacked_spend(t.publisher_earnings, t.txn_fact, t.click_fact)


def publisher_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the publishers won in a month still sell in each later one, per market."""
    t = Tables(spark, root)
    return publishers.publisher_retention(t.txn_fact, t.market_programs)


def final_igmb_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each week's final iGMB, foretold on the day of its first report."""
    t = Tables(spark, root)
    return run_log.final_igmb_estimate(t.txn_fact, t.refresh_runs, t.retail_calendar)


def market_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each market's weekly change in iGMB comes from."""
    t = Tables(spark, root)
    return reports.market_change_drivers(t.publisher_perf, t.retail_calendar, t.market_programs)


def top_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """The published leaders of each market against the order by true sales."""
    t = Tables(spark, root)
    return ranking.top_list_audit(t.publisher_perf, t.publisher_accounts, t.publisher_models, t.retail_calendar, t.market_programs, RUN_DATE)
