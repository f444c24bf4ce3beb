"""Small hand-built inputs for the edge cases of each business rule."""

import datetime as dt
from decimal import Decimal as D

import pytest

from topline import schemas
from topline.functions.dates import in_windows, window_dates
from topline.operators import freshness, merge, periods, quality, ranking, rollups, sellers

AS_OF = dt.date(2018, 2, 26)


def day(n_back):
    return AS_OF - dt.timedelta(days=n_back)


def txn(spark, rows):
    """Rows of (dt, program, publisher, trans, item, seller, channel, device, igmb, irev)."""
    ts = dt.datetime(2018, 1, 1)
    full = [(*r, ts, ts) for r in rows]
    return spark.createDataFrame(full, schemas.TXN_FACT)


def test_window_edges(spark):
    backs = [-1, 0, 40, 41, 89, 90, 100, 101, 364, 365, 375, 376]
    df = spark.createDataFrame([(day(b),) for b in backs], "dt date")
    kept = sorted((AS_OF - r.dt).days for r in df.where(in_windows("dt", AS_OF)).collect())
    assert kept == [0, 40, 90, 100, 365, 375]
    assert len(window_dates(AS_OF)) == 63


def test_device_split_and_compat_counts(spark):
    d = day(1)
    rows = [(d, 1, 7, 1, 1, 5, 6, 1, D("100"), D("10")), (d, 1, 7, 1, 1, 5, 6, 1, D("50"), D("5")),
            (d, 1, 7, 2, 1, 5, 6, 2, D("30"), D("3")), (d, 1, 7, 3, 1, 5, 6, None, D("20"), D("2"))]
    t = txn(spark, rows)
    exact = rollups.device_daily(t, AS_OF).first()
    assert (exact.trans_desktop, exact.trans_mobile) == (2, 1)
    assert (exact.igmb_desktop, exact.igmb_mobile) == (D("170.00"), D("30.00"))
    assert (exact.irev_desktop, exact.irev_mobile) == (D("17.00"), D("3.00"))
    compat = rollups.device_daily(t, AS_OF, count_sentinel=True, concat_key=True).first()
    assert (compat.trans_desktop, compat.trans_mobile) == (3, 2)
    daily = merge.publisher_daily(t, spark.createDataFrame([], schemas.PUBLISHER_EARNINGS),
                                  spark.createDataFrame([], schemas.CLICK_FACT), AS_OF, compat=True).first()
    assert (daily.irev_desktop, daily.irev_mobile) == (D("170.00"), D("30.00"))


def test_desktop_only_key(spark):
    t = txn(spark, [(day(1), 1, 7, 1, 1, 5, 6, 1, D("100"), D("10"))])
    exact = rollups.device_daily(t, AS_OF).first()
    assert (exact.trans_desktop, exact.trans_mobile, exact.igmb_mobile) == (1, 0, D("0.00"))
    compat = rollups.device_daily(t, AS_OF, count_sentinel=True).first()
    assert (compat.trans_desktop, compat.trans_mobile) == (1, 1)


def test_line_key_collision(spark):
    rows = [(day(1), 1, 7, 1, 23, 5, 6, 1, D("1"), D("1")), (day(1), 1, 7, 12, 3, 5, 6, 1, D("1"), D("1"))]
    t = txn(spark, rows)
    assert rollups.device_daily(t, AS_OF).first().trans_desktop == 2
    assert rollups.device_daily(t, AS_OF, concat_key=True).first().trans_desktop == 1


def test_null_class_sum_stays_null(spark):
    t = txn(spark, [(day(1), 1, 7, 1, 1, 5, 6, 2, None, None)])
    r = rollups.device_daily(t, AS_OF).first()
    assert r.igmb_mobile is None and r.igmb_desktop == D("0.00")


def test_clicks_count_ids_with_repeats(spark):
    ts = dt.datetime(2018, 1, 1)
    rows = [(1, ts, day(1), 1, 7, 0, None), (1, ts, day(1), 1, 7, 0, None), (None, ts, day(1), 1, 7, 0, None),
            (2, ts, day(1), 1, 7, 1, None)]
    c = spark.createDataFrame(rows, schemas.CLICK_FACT)
    assert rollups.clicks_daily(c, AS_OF).first().clicks == 2


def test_null_spend_is_zero(spark):
    e = spark.createDataFrame([(1, day(1), 1, 7, "CPA", None, dt.datetime(2018, 1, 1))], schemas.PUBLISHER_EARNINGS)
    assert rollups.spend_daily(e, AS_OF).first().spend == D("0.00")


def _sellers(spark, rows):
    return spark.createDataFrame([(*r, dt.date(2010, 1, 1)) for r in rows], schemas.SELLER_ACCOUNTS)


def _segments(spark, rows):
    return spark.createDataFrame(rows, schemas.SELLER_SEGMENT_HIST)


def test_b2c_rule_kept_and_dropped(spark):
    d = day(1)
    # seller: 1 site 0 with segment; 2 site 3 designation 2; 3 site 0 designation 2 no segment;
    # 4 site 3 designation 1 with segment; 5 null site; 6 unknown seller; null seller.
    sel = _sellers(spark, [(1, 0, 1), (2, 3, 2), (3, 0, 2), (4, 3, 1), (5, None, 2)])
    seg = _segments(spark, [(1, d, d, 36, 1), (4, d, d, 36, 1)])
    t = txn(spark, [(d, 1, 7, i, 1, s, 6, 1, D("1"), D("1")) for i, s in enumerate([1, 2, 3, 4, 5, 6, None])])
    kept = sorted(r.seller_id for r in sellers.b2c_transactions(t, sel, seg, AS_OF).collect())
    assert kept == [1, 2]
    reasons = {r.seller_id: r.reason for r in sellers.b2c_seller_days(t, sel, seg, AS_OF).collect()}
    assert reasons == {1: "segment", 2: "designation", 3: "private", 4: "private", 5: "unknown", 6: "unknown"}


def test_segment_edges(spark):
    sel = _sellers(spark, [(1, 0, 1)])
    beg, end = day(10), day(5)
    seg = _segments(spark, [(1, beg, end, 36, 1), (1, day(30), day(20), 35, 1), (1, day(30), day(20), 42, 1),
                            (1, day(30), day(20), 36, 4)])
    dates = [beg, end, day(4), day(25)]
    t = txn(spark, [(d, 1, 7, i, 1, 1, 6, 1, D("1"), D("1")) for i, d in enumerate(dates)])
    kept = sorted(r.dt for r in sellers.b2c_transactions(t, sel, seg, AS_OF).collect())
    assert kept == [beg, end]


def test_overlapping_segments_fan_out(spark):
    d = day(1)
    sel = _sellers(spark, [(1, 0, 1)])
    seg = _segments(spark, [(1, day(5), d, 36, 1), (1, day(3), d, 37, 2)])
    t = txn(spark, [(d, 1, 7, 1, 1, 1, 6, 1, D("100"), D("10"))])
    exact = sellers.b2c_daily(t, sel, seg, AS_OF).first()
    assert (exact.trans, exact.igmb) == (1, D("100.00"))
    compat = sellers.b2c_daily(t, sel, seg, AS_OF, fan_out=True, concat_key=True).first()
    assert (compat.trans, compat.igmb) == (1, D("200.00"))


def test_null_key_merge(spark):
    d = day(1)
    ts = dt.datetime(2018, 1, 1)
    e = spark.createDataFrame([(1, d, 1, None, "CPA", D("5"), ts)], schemas.PUBLISHER_EARNINGS)
    c = spark.createDataFrame([(i, ts, d, 1, None, 0, None) for i in (1, 2, 3)], schemas.CLICK_FACT)
    t = txn(spark, [(d, 1, None, 1, 1, 1, 6, 1, D("10"), D("1"))])
    one = merge.publisher_daily(t, e, c, AS_OF).collect()
    assert len(one) == 1 and (one[0].spend, one[0].clicks, one[0].igmb_desktop) == (D("5.00"), 3, D("10.00"))
    sep = merge.publisher_daily(t, e, c, AS_OF, compat=True).collect()
    assert len(sep) == 3 and sum(r.spend for r in sep) == D("5.00")


def _perf(spark, rows):
    z = D("0")
    return spark.createDataFrame([(d, p, pub, 0, 0, D(str(g)), z, z, 0, z, z) for d, p, pub, g in rows],
                                 schemas.PUBLISHER_PERF)


def _calendar(spark, first=dt.date(2017, 1, 1), last=dt.date(2018, 12, 31)):
    rows = []
    d = first
    while d <= last:
        q = (d.month - 1) // 3
        qb = dt.date(d.year, 3 * q + 1, 1)
        qe = (dt.date(d.year + (q == 3), (3 * q + 3) % 12 + 1, 1) - dt.timedelta(days=1))
        sunday = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        rows.append((d, (d.weekday() + 1) % 7 + 1, sunday, sunday + dt.timedelta(days=6), d.year * 100 + d.month,
                     d.year * 4 + q, qb, qe, d.year))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, schemas.RETAIL_CALENDAR)


def test_ranking_ties_exclusions_and_labels(spark):
    cal = _calendar(spark)
    q_day = dt.date(2017, 11, 1)
    perf = _perf(spark, [(q_day, 1, 7, 50), (q_day, 1, 3, 50), (q_day, 1, -999, 900), (q_day, 1, None, 800),
                         (dt.date(2018, 2, 20), 1, 3, 1)])
    accounts = spark.createDataFrame([], schemas.PUBLISHER_ACCOUNTS)
    models = spark.createDataFrame([], schemas.PUBLISHER_MODELS)
    rows = ranking.publisher_ranking(perf, accounts, models, cal, AS_OF).orderBy("rk").collect()
    assert [(r.publisher_id, r.rk) for r in rows] == [(3, 1), (7, 2)]
    assert rows[0].company_name is None and (rows[0].bm, rows[0].sub_bm) == ("Unknown", "Unknown")


def test_repeated_dimension_row_multiplies(spark):
    cal = _calendar(spark)
    perf = _perf(spark, [(dt.date(2017, 11, 1), 1, 7, 50), (dt.date(2018, 2, 20), 1, 7, 1)])
    ts = dt.datetime(2017, 1, 1)
    accounts = spark.createDataFrame([(7, "Acme", "DE", "ACTIVE", ts)] * 2, schemas.PUBLISHER_ACCOUNTS)
    models = spark.createDataFrame([], schemas.PUBLISHER_MODELS)
    rows = ranking.publisher_ranking(perf, accounts, models, cal, AS_OF).collect()
    assert len(rows) == 1 and rows[0].igmb == D("100.00")


def _facts_with_latest(spark, latest):
    ts = dt.datetime(2018, 1, 1)
    dates = [latest] if latest else [dt.date(2017, 1, 1)]
    return spark.createDataFrame([(d,) for d in dates], "dt date")


@pytest.mark.parametrize("lags,ready_any,ready_all", [((2, 2, 2), True, True), ((2, 5, 5), True, False),
                                                     ((3, 3, 3), False, False), ((None, None, None), False, False)])
def test_freshness_gate(spark, lags, ready_any, ready_all):
    facts = {f"s{i}": _facts_with_latest(spark, None if lag is None else day(lag)) for i, lag in enumerate(lags)}
    fresh = freshness.source_freshness(facts, AS_OF)
    assert freshness.freshness_gate(fresh, AS_OF, "any").first().ready is ready_any
    assert freshness.freshness_gate(fresh, AS_OF, "all").first().ready is ready_all


@pytest.mark.parametrize("as_of,latest,ready", [(dt.date(2017, 7, 10), dt.date(2017, 7, 8), True),
                                                (dt.date(2017, 7, 24), dt.date(2017, 7, 21), False),
                                                (dt.date(2017, 10, 9), None, False),
                                                (dt.date(2018, 2, 26), dt.date(2018, 2, 24), True)])
def test_gate_vectors_from_run_history(spark, as_of, latest, ready):
    facts = {name: _facts_with_latest(spark, latest) for name in ("a", "b", "c")}
    gate = freshness.freshness_gate(freshness.source_freshness(facts, as_of), as_of).first()
    assert gate.ready is ready


def _control(spark, rows):
    return spark.createDataFrame([(r, d, dt.datetime(2018, 1, 1, i)) for i, (r, d) in enumerate(rows)],
                                 schemas.REPORT_CONTROL)


@pytest.mark.parametrize("latest,ready", [(dt.date(2017, 1, 20), False), (dt.date(2017, 1, 21), True)])
def test_report_due(spark, latest, ready):
    perf = _perf(spark, [(latest, 1, 7, 1)])
    control = _control(spark, [("weekly_top", dt.date(2017, 1, 14)), ("weekly_top", dt.date(2017, 1, 21))])
    assert freshness.report_due(perf, control, dt.date(2017, 1, 23)).first().ready is ready


@pytest.mark.parametrize("data_dt,begin,end", [(dt.date(2018, 1, 1), dt.date(2017, 10, 1), dt.date(2017, 12, 31)),
                                               (dt.date(2017, 12, 31), dt.date(2017, 7, 1), dt.date(2017, 9, 30))])
def test_previous_quarter(spark, data_dt, begin, end):
    one = spark.createDataFrame([(data_dt,)], "data_dt date")
    row = periods.previous_quarter(_calendar(spark), one).first()
    assert (row.qtr_beg_dt, row.qtr_end_dt) == (begin, end)


@pytest.mark.parametrize("ranked,rebuild", [(dt.date(2017, 12, 30), True), (dt.date(2017, 12, 31), False)])
def test_ranking_stale(spark, ranked, rebuild):
    prev = spark.createDataFrame([(8071, dt.date(2017, 10, 1), dt.date(2017, 12, 31))],
                                 "qtr_id int, qtr_beg_dt date, qtr_end_dt date")
    control = _control(spark, [("ranking", ranked)])
    assert freshness.ranking_stale(prev, control).first().rebuild is rebuild


@pytest.mark.parametrize("data_dt,due", [(dt.date(2018, 2, 24), dt.date(2018, 3, 3)),
                                         (dt.date(2018, 2, 21), dt.date(2018, 2, 24))])
def test_next_due_date(spark, data_dt, due):
    one = spark.createDataFrame([(data_dt,)], "data_dt date")
    assert periods.next_due_date(_calendar(spark), one).first().next_due_dt == due


def test_lists_end_at_rank_125(spark):
    """130 publishers of one programme and market, the last six with equal sums; another programme has three."""
    totals = [(p, k, f"n{k}", "x", "y", day(1), D(1000 - min(k, 125))) for p, n in ((11, 130), (12, 3)) for k in range(1, n + 1)]
    totals = spark.createDataFrame(totals, schemas.PUBLISHER_RANKING.fieldNames()[:-1]).repartition(7)
    markets = spark.createDataFrame([("ES", 11), ("FR", 12)], schemas.MARKET_PROGRAMS)
    want = {(1, k, k) for k in range(1, 126)} | {(2, k, k) for k in range(1, 4)}
    assert {(r.program_id - 10, r.publisher_id, r.rk) for r in ranking.top_publishers(totals).collect()} == want
    assert {(1 + (r.market == "FR"), r.publisher_id, r.rk) for r in ranking.market_report(totals, markets).collect()} == want


def test_segment_row_that_ends_before_it_begins(spark):
    """It overlaps with nothing, but counts among the seller's rows."""
    rows = [(1, day(20), day(10), 36, 1), (1, day(12), day(5), 36, 2), (1, day(5), day(9), 37, 3), (2, day(20), day(10), 36, 1), (2, day(5), day(9), 36, 1)]
    found = quality.overlapping_segments(spark.createDataFrame(rows, schemas.SELLER_SEGMENT_HIST)).collect()
    assert [tuple(r) for r in found] == [(1, 3, day(12))]


def test_interval_join_keeps_every_row(spark):
    lines = txn(spark, [(day(n), 1, 7, k, 1, seller, 6, 1, D("1"), D("1")) for k, (n, seller) in enumerate([(10, 1), (10, 1), (9, 1), (30, 1), (10, None), (10, 2)])])
    segments = [(1, day(20), day(10), 36, 1), (1, day(12), day(5), 36, 2), (1, day(40), day(1), 99, 2), (None, day(40), day(1), 36, 1)]
    joined = sellers.segment_interval_join(lines, spark.createDataFrame(segments, schemas.SELLER_SEGMENT_HIST))
    assert joined.columns == [*lines.columns, "beg_dt", "end_dt", "group_cd", "segment_cd"]
    assert sorted((r.trans_id, r.segment_cd or 0) for r in joined.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 2), (3, 0), (4, 0), (5, 0)]
