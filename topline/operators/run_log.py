"""What the log of weekly refresh runs says about late facts: rows no run picked up, and how early figures held.

The log has a row per run and the calendar a row per day, so what is derived from them is small and is broadcast.
Each fact table is read once and summed before anything is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.config import RESTATEMENT_WINDOWS
from topline.functions.dates import as_date, in_windows, shift
from topline.operators.rollups import affiliate_rows
from topline.schemas import MONEY_SUM


def last_restated(runs: DataFrame, windows: Sequence[tuple[int, int]] = RESTATEMENT_WINDOWS) -> DataFrame:
    """(dt, last_ts): the start of the last run that restated each date. Failed runs restated nothing."""
    spans = [F.sequence(F.date_sub("run_dt", max(w)), F.date_sub("run_dt", min(w))) for w in windows]
    return (runs.where(~F.col("outcome").eqNullSafe(F.lit("FAILED")))
            .select("started_ts", F.explode(F.concat(*spans)).alias("dt"))
            .groupBy("dt").agg(F.max("started_ts").alias("last_ts")))


def next_window_date(col: Column, as_of: _dt.date, windows: Sequence[tuple[int, int]] = RESTATEMENT_WINDOWS) -> Column:
    """The first day after ``as_of`` on which a run would restate the date; null when its last window is over."""
    tomorrow = F.lit(shift(as_of, 1))
    days = [F.when(F.date_add(col, max(w)) >= tomorrow, F.greatest(F.date_add(col, min(w)), tomorrow)) for w in windows]
    return F.least(*days) if len(days) > 1 else days[0]


def restatement_gaps(txn: DataFrame, earnings: DataFrame, runs: DataFrame, as_of: _dt.date,
                     windows: Sequence[tuple[int, int]] = RESTATEMENT_WINDOWS) -> DataFrame:
    """Dates with rows that no run restated after they had arrived, the run of ``as_of`` included.

    A run sees what was loaded before it began. So a row is missed if the last run that restated its date began
    no later than the row arrived, whatever earlier runs did.
    """
    day = as_date(as_of)
    facts = {"txn_fact": affiliate_rows(txn, windows=None).select("dt", "load_ts", F.col("igmb").alias("amount")),
             "publisher_earnings": earnings.select("dt", "load_ts", F.col("earnings_usd").alias("amount"))}
    restated = F.broadcast(last_restated(runs, windows))
    parts = []
    for name, rows in facts.items():
        open_rows = rows.where(~F.coalesce(in_windows("dt", day, windows), F.lit(False))).join(restated, "dt", "left")
        missed = open_rows.where(~F.coalesce(F.col("load_ts") < F.col("last_ts"), F.lit(False)))
        parts.append(missed.groupBy("dt").agg(
            F.count(F.lit(1)).alias("missed_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("missed_amount"))
            .select(F.lit(name).alias("source"), "dt", "missed_rows", "missed_amount",
                    next_window_date(F.col("dt"), day, windows).alias("next_window_dt")))
    return parts[0].unionByName(parts[1])


def first_reports(runs: DataFrame, calendar: DataFrame) -> DataFrame:
    """(week_beg_dt, run_dt, started_ts): the earliest complete run dated after each retail week.

    Weeks and runs are put in one order of days, and each week looks at the runs ahead of it.
    """
    done = runs.where((F.col("outcome") == "COMPLETE") & F.col("started_ts").isNotNull())
    done = done.select(F.unix_date("run_dt").alias("day"), F.struct("started_ts", "run_dt").alias("run"))
    weeks = calendar.select("retail_week_beg_dt", F.unix_date("retail_week_end_dt").alias("day")).distinct()
    ahead = Window.orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    both = weeks.unionByName(done, allowMissingColumns=True).withColumn("first", F.min("run").over(ahead))
    return both.where(F.col("retail_week_beg_dt").isNotNull() & F.col("first").isNotNull()).select(
        F.col("retail_week_beg_dt").alias("week_beg_dt"), "first.run_dt", "first.started_ts")


def first_report_accuracy(txn: DataFrame, runs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Affiliate iGMB of each week and programme as first reported, against all that has arrived since."""
    days = calendar.select(F.col("cal_dt").alias("dt"), F.col("retail_week_beg_dt").alias("week_beg_dt"))
    days = days.join(F.broadcast(first_reports(runs, calendar)), "week_beg_dt")
    rows = affiliate_rows(txn, windows=None).join(F.broadcast(days), "dt")
    early = F.when(F.col("load_ts") < F.col("started_ts"), F.col("igmb"))
    sums = rows.groupBy("week_beg_dt", "program_id", "run_dt").agg(
        F.coalesce(F.sum(early), F.lit(0)).cast(MONEY_SUM).alias("first_igmb"),
        F.coalesce(F.sum("igmb"), F.lit(0)).cast(MONEY_SUM).alias("final_igmb"))
    share = F.when(F.col("final_igmb") != 0, F.col("first_igmb").cast("double") / F.col("final_igmb").cast("double"))
    return sums.withColumn("first_share", share)


def final_igmb_estimate(txn: DataFrame, runs: DataFrame, calendar: DataFrame, settled: int = 120) -> DataFrame:
    """The final affiliate iGMB of each week and programme, foretold on the day of its first report.

    Weeks that ended more than ``settled`` days before that report show how much first figures grow: what had arrived
    of them when the report began, over what their own first reports held. Later rows never change an estimate.

    Each sale is summed under the first report that could see it, so the facts are read once and shrink to a few rows
    per week and programme before those meet the reports that build on them.
    """
    reports = first_reports(runs, calendar)
    later = reports.select(F.col("run_dt").alias("later_dt"), F.col("started_ts").alias("later_ts")).distinct()
    settled_by = F.date_add("week_beg_dt", 6 + settled) < F.col("later_dt")
    weeks = reports.join(F.broadcast(later), settled_by, "left").groupBy(*reports.columns).agg(
        F.sort_array(F.collect_list(F.when(F.col("later_ts").isNotNull(), F.struct("later_ts", "later_dt")))).alias("later"))
    days = calendar.select(F.col("cal_dt").alias("dt"), F.col("retail_week_beg_dt").alias("week_beg_dt")).join(F.broadcast(weeks), "week_beg_dt")

    rows = affiliate_rows(txn, windows=None).join(F.broadcast(days), "dt")
    starts = F.col("later.later_ts")
    seen = F.when(F.col("load_ts") < F.get(starts, F.lit(0)), F.get(starts, F.lit(0))).otherwise(F.array_min(F.filter(starts, lambda ts: ts > F.col("load_ts"))))
    key = ["week_beg_dt", "program_id", "run_dt", "started_ts"]
    sums = rows.groupBy(*key, seen.alias("seen_ts")).agg(
        F.sum(F.when(F.col("load_ts") < F.col("started_ts"), F.col("igmb"))).alias("first"), F.sum("igmb").alias("igmb"))

    known = sums.join(F.broadcast(weeks.select("week_beg_dt", "later")), "week_beg_dt").select("program_id", "seen_ts", "first", "igmb", F.explode("later").alias("by"))
    arrived = F.sum(F.when(F.col("seen_ts") <= F.col("by.later_ts"), F.col("igmb")))
    base = known.groupBy(F.col("program_id").alias("_program"), F.col("by.later_dt").alias("_run_dt"), F.col("by.later_ts").alias("_ts")).agg(
        F.when(F.sum("first") != 0, F.coalesce(arrived, F.lit(0)).cast("double") / F.sum("first").cast("double")).alias("growth"))
    reported = sums.groupBy(*key).agg(F.coalesce(F.sum("first"), F.lit(0)).cast(MONEY_SUM).alias("first_igmb"),
                                      F.coalesce(F.sum("igmb"), F.lit(0)).cast(MONEY_SUM).alias("final_igmb"))
    same = F.col("program_id").eqNullSafe(F.col("_program")) & (F.col("run_dt") == F.col("_run_dt")) & (F.col("started_ts") == F.col("_ts"))
    return reported.join(base, same, "left").select("week_beg_dt", "program_id", "run_dt", "first_igmb", "growth",
                                                    (F.col("first_igmb").cast("double") * F.col("growth")).alias("expected_igmb"), "final_igmb")
