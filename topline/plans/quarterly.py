"""The quarterly ranking job.

If the weekly report is due (the latest performance date has reached its watermark), the
ES and FR extracts are refreshed and the weekly watermark advances. Before that, a stored
ranking that no longer covers the previous quarter is rebuilt and replaced whole, and its
own watermark advances too.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.config import RANKING_JOB_MARKETS, RANKING_REPORT, TOP_N, WEEKLY_REPORT
from topline.operators.freshness import current_watermark, ranking_stale, report_due
from topline.operators.periods import data_date, next_due_date
from topline.operators.ranking import market_report, previous_quarter_of, publisher_ranking
from topline.plans.status import record
from topline.plans.weekly import WeeklyStore, weekly_refresh
from topline.schemas import PUBLISHER_RANKING, REPORT_CONTROL, REPORT_RUN
from topline.sources.store import VersionedTable, append_rows, write_market_extracts
from topline.sources.tables import Tables


def quarterly_ranking_job(sources: Tables, perf: DataFrame, ranking_table: VersionedTable, control_path: str,
                          extracts_path: str, status_path: str, as_of: _dt.date,
                          markets: Sequence[str] = RANKING_JOB_MARKETS, n: int = TOP_N, force: bool = False,
                          job: str = "quarterly_ranking") -> DataFrame:
    """Run the report if it is due; return the ranking rows written (none if the ranking was current)."""
    spark = sources.spark
    control = spark.read.schema(REPORT_CONTROL).parquet(control_path)
    due = report_due(perf, control, as_of).first()
    if not due["ready"]:
        record(spark, status_path, job, as_of, "due", "not_ready", f"data_dt={due['data_dt']} due_dt={due['due_dt']}")
        return spark.createDataFrame([], PUBLISHER_RANKING)
    calendar = sources.retail_calendar
    stale = ranking_stale(previous_quarter_of(perf, calendar, as_of), control, force=force).first()
    rebuild = bool(stale["rebuild"])
    if rebuild:
        ranking_table.replace(publisher_ranking(perf, sources.publisher_accounts, sources.publisher_models, calendar, as_of))
    stored = ranking_table.read()
    write_market_extracts(market_report(stored, sources.market_programs, n=n, only=markets), extracts_path, markets)
    now = F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    weekly = next_due_date(calendar, data_date(perf, as_of)).select(
        F.lit(WEEKLY_REPORT).alias("report"), F.col("next_due_dt").alias("watermark_dt"), now.alias("updated_ts"))
    ranked = stored.agg(F.max("end_dt").alias("watermark_dt")).select(
        F.lit(RANKING_REPORT).alias("report"), "watermark_dt", now.alias("updated_ts")).where(F.lit(rebuild))
    append_rows(weekly.unionByName(ranked).where(F.col("watermark_dt").isNotNull()), control_path)
    record(spark, status_path, job, as_of, "rebuild", "written" if rebuild else "skipped", f"ranked_through={stale['ranked_through']}")
    record(spark, status_path, job, as_of, "extracts", "written", ",".join(markets))
    return stored if rebuild else spark.createDataFrame([], PUBLISHER_RANKING)


def report_cycle(sources: Tables, store: WeeklyStore, ranking_table: VersionedTable, control_path: str, as_of: _dt.date) -> DataFrame:
    """A report run, a weekly refresh and another report run, on the same stored tables; a row for each report run.

    ``data_dt`` and ``due_dt`` are what the run found, ``ranked_through`` and ``next_due_dt`` the watermarks it left.
    """
    spark, rows = sources.spark, []

    def watermark(report: str) -> _dt.date | None:
        return current_watermark(spark.read.schema(REPORT_CONTROL).parquet(control_path), report).first()[0]

    for run in (1, 2):
        if run > 1:
            weekly_refresh(sources, store, as_of)
        perf, before = store.daily.read(), ranking_table.versions()
        due = report_due(perf, spark.read.schema(REPORT_CONTROL).parquet(control_path), as_of).first()
        quarterly_ranking_job(sources, perf, ranking_table, control_path, f"{store.extracts_path}_by_ranking", store.status_path, as_of)
        rows.append((run, due["data_dt"], due["due_dt"], due["ready"], ranking_table.versions() != before, watermark(RANKING_REPORT), watermark(WEEKLY_REPORT)))
    return spark.createDataFrame(rows, REPORT_RUN)
