"""The quarterly ranking job: not due, due with a current ranking, due with a stale one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topline import schemas
from topline.plans.publication import read_extracts
from topline.plans.quarterly import quarterly_ranking_job
from topline.plans.status import read_status
from topline.session import scratch_dir
from topline.sources.store import VersionedTable, append_rows, read_watermarks
from topline.sources.tables import Tables

AS_OF = dt.date(2018, 2, 26)


@pytest.mark.parametrize(("weekly", "ranked", "due", "rebuilt"), [
    (dt.date(2018, 3, 31), dt.date(2017, 9, 30), False, False),
    (dt.date(2018, 2, 17), dt.date(2017, 12, 31), True, False),
    (dt.date(2018, 2, 17), dt.date(2017, 9, 30), True, True),
])
def test_job_advances_what_it_should(spark, sf001, weekly, ranked, due, rebuilt):
    sources, base = Tables(spark, sf001), scratch_dir(spark, "quarterly-test")
    stamp = dt.datetime(2018, 1, 1)
    control = spark.createDataFrame([("weekly_top", weekly, stamp), ("ranking", ranked, stamp)], schemas.REPORT_CONTROL)
    append_rows(control, f"{base}/control")
    table = VersionedTable(spark, f"{base}/ranking", schemas.PUBLISHER_RANKING)
    earlier = spark.createDataFrame([(12, 1, "a", "x", "y", ranked, 5, 1)], "program_id int, publisher_id long, company_name string, bm string, sub_bm string, end_dt date, igmb int, rk int")
    table.replace(earlier)
    rows = quarterly_ranking_job(sources, sources.publisher_perf, table, f"{base}/control", f"{base}/extracts", f"{base}/status", AS_OF)
    assert (rows.count() > 0) == rebuilt
    assert (table.read().count() > 1) == rebuilt
    marks = {r.report: r.watermark_dt for r in read_watermarks(spark.read.parquet(f"{base}/control")).collect()}
    assert (marks["weekly_top"] > weekly) == due
    assert (marks["ranking"] > ranked) == rebuilt
    assert (read_status(spark, f"{base}/status").where(F.col("step") == "extracts").count() == 1) == due
    assert due or read_extracts(spark, f"{base}/extracts").count() == 0
