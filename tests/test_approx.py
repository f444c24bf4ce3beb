"""Estimated distinct counts stay within 5 % (or 1) of the exact counts."""

from pyspark.sql import functions as F

from topline import queries


def _within(estimate, exact):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_device_daily_approx_counts(spark, sf001):
    key = ["dt", "program_id", "publisher_id"]
    exact = queries.device_daily(spark, sf001).select(*key, F.col("trans_desktop").alias("xd"), F.col("trans_mobile").alias("xm"),
                                                      F.col("igmb_desktop").alias("gd"))
    approx = queries.device_daily_approx(spark, sf001)
    rows = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in key]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert _within(r.trans_desktop, r.xd) and _within(r.trans_mobile, r.xm)
        assert r.igmb_desktop == r.gd


def test_distinct_sellers_approx(spark, sf001):
    from topline.operators.periods import with_calendar
    from topline.sources.tables import Tables

    t = Tables(spark, sf001)
    rows = with_calendar(t.txn_fact.where("channel_id = 6"), t.retail_calendar, ["qtr_id"])
    exact = rows.groupBy("qtr_id", "program_id", "publisher_id").agg(F.count_distinct("seller_id").alias("x"))
    approx = queries.distinct_sellers_approx(spark, sf001)
    key = ["qtr_id", "program_id", "publisher_id"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in key]).collect()
    assert len(joined) == approx.count()
    assert all(_within(r.sellers, r.x) for r in joined)
