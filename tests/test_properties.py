"""Laws of the daily merge and the ranking, and a date-split JDBC scan."""

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import compare
from topline import queries, schemas
from topline.operators import merge, ranking
from topline.sources.tables import Tables, read_jdbc


def test_daily_merge_conserves_totals(spark, sf001):
    daily = queries.publisher_daily(spark, sf001)
    totals = daily.agg(*[F.sum(c).alias(c) for c in ("spend", "clicks", "igmb_desktop", "trans_mobile")]).first()
    spend = queries.spend_daily(spark, sf001).agg(F.sum("spend")).first()[0]
    clicks = queries.clicks_daily(spark, sf001).agg(F.sum("clicks")).first()[0]
    device = queries.device_daily(spark, sf001).agg(F.sum("igmb_desktop"), F.sum("trans_mobile")).first()
    assert (totals.spend, totals.clicks) == (spend, clicks)
    assert (totals.igmb_desktop, totals.trans_mobile) == (device[0], device[1])


def test_ranks_are_consecutive(spark, sf001):
    ranked = queries.publisher_ranking(spark, sf001)
    per_programme = ranked.groupBy("program_id").agg(F.count(F.lit(1)).alias("n"), F.min("rk").alias("lo"),
                                                     F.max("rk").alias("hi"), F.count_distinct("rk").alias("d"))
    for r in per_programme.collect():
        assert r.lo == 1 and r.hi == r.n == r.d


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = compare.rows_of_spark(queries.publisher_daily(spark, sf001))
    t = Tables(spark, sf001)
    spread = merge.publisher_daily(t.txn_fact.repartition(13), t.publisher_earnings.repartition(5),
                                   t.click_fact.repartition(7), dt.date(2018, 2, 26))
    assert compare.rows_of_spark(spread) == before


amounts = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(amounts)
def test_ranking_orders_by_total(spark, rows):
    z = D("0")
    day = dt.date(2017, 11, 1)
    perf = spark.createDataFrame([(day, 1, p, 0, 0, None if v is None else D(v), z, z, 0, z, z) for p, v in rows],
                                 schemas.PUBLISHER_PERF)
    totals = {}
    for p, v in rows:
        totals[p] = totals.get(p, 0) + (v or 0)
    empty_a = spark.createDataFrame([], schemas.PUBLISHER_ACCOUNTS)
    empty_m = spark.createDataFrame([], schemas.PUBLISHER_MODELS)
    dates = spark.createDataFrame([(day, 1)], "cal_dt date, qtr_id int")
    got = ranking.rank_within(ranking.labelled_totals(perf.join(F.broadcast(dates), F.col("dt") == F.col("cal_dt")),
                                                      empty_a, empty_m), ["program_id"]).orderBy("rk").collect()
    want = sorted(totals, key=lambda p: (-totals[p], p))
    assert [r.publisher_id for r in got] == want
    assert [r.igmb for r in got] == [D(totals[p]) for p in want]


def test_jdbc_scan_split_by_date(spark, sf001):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    rows = Tables(spark, sf001).publisher_earnings.select("earning_id", "dt", "program_id", "earnings_usd")
    rows.write.jdbc(url, "EARNINGS", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    scanned = read_jdbc(spark, url, "EARNINGS", "dt", "2016-12-01", "2018-02-24", 4,
                        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert scanned.rdd.getNumPartitions() == 4
    assert compare.rows_of_spark(scanned.select("earning_id", "dt", "program_id", "earnings_usd")) == \
        compare.rows_of_spark(rows)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_range_ranking_equals_window_ranking(spark, sf001, partitions):
    t = Tables(spark, sf001)
    from topline.operators.periods import with_calendar

    rows = with_calendar(t.publisher_perf, t.retail_calendar, ["qtr_id"])
    totals = ranking.labelled_totals(rows, t.publisher_accounts, t.publisher_models, ["qtr_id"])
    by_window = ranking.rank_within(totals, ["qtr_id", "program_id"])
    by_ranges = ranking.rank_by_ranges(totals, ["qtr_id", "program_id"], partitions=partitions)
    assert compare.rows_of_spark(by_ranges) == compare.rows_of_spark(by_window.select(*by_ranges.columns))
