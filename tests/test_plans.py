"""Physical plan properties the queries are designed for."""

import contextlib
import io
import re

import pytest

from topline import queries


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH = ["spend_daily", "clicks_daily", "device_daily", "publisher_daily", "publisher_daily_compat", "b2c_daily",
         "b2c_daily_compat", "publisher_ranking", "top_publishers", "market_report", "ranking_history",
         "rank_movement", "restatement_delta", "b2c_share_quarterly", "publisher_weekly", "market_weekly_totals",
         "monthly_reconciliation", "period_comparison", "overlapping_segments", "duplicate_transaction_lines",
         "device_daily_approx", "distinct_sellers_approx"]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(queries, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_window_filter_reaches_scan(spark, sf001):
    text = plan(queries.spend_daily(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and "dt" in pushed[0] and "Or" in pushed[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(queries.device_daily(spark, sf001))
    schema = re.findall(r"ReadSchema: struct<(.*)>", text)[0]
    assert "load_ts" not in schema and "seller_id" not in schema and "trans_ts" not in schema


def test_top_n_is_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(queries.top_publishers(spark, sf001))


def test_daily_merge_shuffles_twice(spark, sf001):
    text = plan(queries.publisher_daily(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) <= 2
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_calendar_is_broadcast(spark, sf001):
    text = plan(queries.publisher_weekly(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_b2c_range_join_is_keyed_on_seller(spark, sf001):
    text = plan(queries.b2c_daily(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_lines_never_meet_the_segment_history_by_seller_alone(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(queries.segment_interval_join(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(([^)]*), \d+\)", text)
    by_seller = [columns for columns, keys in shuffled if keys.split("#")[0] == "seller_id" and "," not in keys]
    assert by_seller and not any("trans_id" in columns for columns in by_seller)
