"""The weekly report against the daily tables and the market lists it is made of."""

import datetime as dt
import os

import pytest

import compare
from topline import queries
from topline.plans.weekly_report import period_windows, publish_weekly_top
from topline.sources.tables import Tables
from topline.sql import statement

REPORT = """
WITH leaders AS ({market_report}), daily AS ({publisher_daily}), b2c AS ({b2c_daily}),
markets AS (SELECT DISTINCT market, program_id FROM market_programs),
periods(period, first_day) AS (VALUES ('latest', DATE '2018-02-18'), ('week_ago', DATE '2018-02-11'),
                               ('quarter_ago', DATE '2017-11-19'), ('year_ago', DATE '2017-02-19')),
sums AS (
    SELECT market, publisher_id, period, SUM(igmb_desktop + igmb_mobile) AS igmb, SUM(trans_desktop + trans_mobile) AS trans,
           SUM(spend) AS spend, SUM(clicks) AS clicks
    FROM daily JOIN markets USING (program_id) JOIN periods ON dt BETWEEN first_day AND first_day + 6 GROUP BY ALL
), b2c_sums AS (
    SELECT market, publisher_id, period, SUM(igmb) AS b2c_igmb
    FROM b2c JOIN markets USING (program_id) JOIN periods ON dt BETWEEN first_day AND first_day + 6 GROUP BY ALL
)
SELECT l.market, l.rk, l.publisher_id, l.company_name, l.bm, l.sub_bm, p.period, CAST(COALESCE(s.igmb, 0) AS DECIMAL(28,2)),
       CAST(COALESCE(s.trans, 0) AS BIGINT), CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)), CAST(COALESCE(s.clicks, 0) AS BIGINT),
       CAST(COALESCE(b.b2c_igmb, 0) AS DECIMAL(28,2))
FROM leaders l CROSS JOIN periods p
LEFT JOIN sums s ON s.market = l.market AND s.publisher_id = l.publisher_id AND s.period = p.period
LEFT JOIN b2c_sums b ON b.market = l.market AND b.publisher_id = l.publisher_id AND b.period = p.period
"""


def test_latest_week_ends_before_the_run():
    monday = dt.date(2018, 2, 26)
    assert [period_windows(monday + dt.timedelta(days=k))[0] for k in range(7)] == [(2 + k, 8 + k) for k in range(6)] + [(1, 7)]


def test_closed_gate_writes_nothing(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    out = tmp_path / "extracts"
    assert publish_weekly_top(tables, tables.publisher_perf, str(out), dt.date(2019, 6, 3)).count() == 0
    assert not out.exists()
