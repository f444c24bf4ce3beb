"""Small hand-built inputs for reports on market changes, published leaders and early estimates."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from topline.operators import ranking, reports, run_log

SUNDAY = dt.date(2017, 10, 1)


def later(days):
    return SUNDAY + dt.timedelta(days=days)


def perf(spark, rows):
    """Daily rows of (dt, program, publisher, igmb), all of it from desktops."""
    df = spark.createDataFrame([(*r[:3], D(r[3])) for r in rows], "dt date, program_id int, publisher_id long, igmb_desktop decimal(18,2)")
    zero = {c: F.lit(0) for c in ("igmb_mobile", "trans_desktop", "trans_mobile", "irev_desktop", "irev_mobile", "spend", "clicks")}
    return df.withColumns(zero)


@pytest.fixture(scope="module")
def calendar(spark):
    days = spark.range(300).select(F.date_add(F.lit(SUNDAY), F.col("id").cast("int")).alias("cal_dt"))
    week = F.date_sub("cal_dt", F.dayofweek("cal_dt") - 1)
    quarter = {"qtr_id": F.year("cal_dt") * 4 + F.quarter("cal_dt"), "qtr_beg_dt": F.trunc("cal_dt", "quarter"),
               "qtr_end_dt": F.date_sub(F.add_months(F.trunc("cal_dt", "quarter"), 3), 1)}
    return days.withColumns({"retail_week_beg_dt": week, "retail_week_end_dt": F.date_add(week, 6), **quarter}).cache()


def test_market_change_drivers(spark, calendar):
    rows = [(later(0), 1, 7, 10), (later(8), 1, 7, 4), (later(9), 2, 7, 9), (later(1), 1, 8, 5), (later(7), 1, 9, 5), (later(7), 1, 6, 5),
            (later(7), 1, -999, 2), (later(7), 1, None, 1), (later(21), 1, 7, 3)]
    markets = spark.createDataFrame([("DE", 1), ("DE", 2), ("DE", 2)], "market string, program_id int")
    got = {tuple(r)[2:] for r in reports.market_change_drivers(perf(spark, rows), calendar, markets).where(F.col("week_beg_dt") == later(7)).collect()}
    assert got == {("grown", 1, D(10), D(13), 7), ("stopped", 1, D(5), D(0), 8), ("started", 2, D(0), D(10), 6), ("unattributed", 0, D(0), D(3), None)}
    assert reports.market_change_drivers(perf(spark, rows), calendar, markets).where(F.col("week_beg_dt") != later(7)).isEmpty()


def test_a_repeated_account_pushes_others_off_the_list(spark, calendar):
    """130 publishers with falling sales; the last is stored as two companies and so listed with twice its total."""
    rows = [(later(3), 1, k, 1000 - k) for k in range(1, 131)] + [(later(100), 1, 1, 5)]
    accounts = spark.createDataFrame([(130, "A"), (130, "A"), (1, "B")], "publisher_id long, company_name string")
    models = spark.createDataFrame([], "publisher_id long, bm string, sub_bm string")
    markets = spark.createDataFrame([("DE", 1)], "market string, program_id int")
    totals = ranking.publisher_quarter_totals(perf(spark, rows), accounts, models, calendar, later(101))
    assert ranking.top_publishers(totals).count() == ranking.market_report(totals, markets).count() == 125
    got = {r.publisher_id: r for r in ranking.top_list_audit(perf(spark, rows), accounts, models, calendar, markets, later(101)).collect()}
    assert {k for k, r in got.items() if r.status == "kept"} == set(range(1, 125))
    assert tuple(got[125])[2:] == ("missed", D(875), 125, 0, None, None)
    assert tuple(got[130])[2:] == ("undue", D(870), 130, 1, D(1740), 1)
    assert len(got) == 126


def test_estimate_grows_by_what_settled_weeks_gained(spark, calendar):
    """The first week had 100 at its first report and 150 when the later week was reported; 50 more came after that."""
    at = lambda days: dt.datetime.combine(later(days), dt.time(5))
    sales = [(later(2), at(3), 100), (later(2), at(20), 50), (later(2), at(200), 50), (later(140), at(141), 10), (later(140), at(160), 1)]
    txn = spark.createDataFrame([(d, 1, 7, 6, ts, D(x)) for d, ts, x in sales],
                                "dt date, program_id int, publisher_id long, channel_id int, load_ts timestamp, igmb decimal(18,2)")
    runs = spark.createDataFrame([(later(8), at(8), "COMPLETE"), (later(148), at(148), "COMPLETE"), (later(148), at(148), "COMPLETE"), (later(150), at(150), "FAILED")],
                                 "run_dt date, started_ts timestamp, outcome string")
    got = sorted(run_log.final_igmb_estimate(txn, runs, calendar).collect())
    assert [tuple(r)[3:] for r in got] == [(D(100), None, None, D(200)), (D(10), 1.5, 15.0, D(11))]
