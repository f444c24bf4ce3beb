"""Weekly publication of the per-market leader lists, held back when the sources are stale."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline.config import MARKETS, TOP_N
from topline.operators.freshness import freshness_gate, source_freshness
from topline.operators.ranking import MARKET_COLUMNS, market_report, publisher_quarter_totals
from topline.plans.status import record
from topline.schemas import MARKET_REPORT
from topline.sources.store import VersionedTable, write_market_extracts
from topline.sources.tables import Tables


def read_extracts(spark: SparkSession, path: str, markets: Sequence[str] | None = None) -> DataFrame:
    """The current rows of the market extracts below ``path``."""
    df = VersionedTable(spark, path, MARKET_REPORT, "market").read().select(*MARKET_COLUMNS)
    if markets is not None:
        df = df.where(F.col("market").isin(*markets))
    return df


def extract_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds the current extract of each market, and nothing else."""
    return VersionedTable(spark, path, MARKET_REPORT, "market").folders()


def publish_market_extracts(sources: Tables, perf: DataFrame, extracts_path: str, status_path: str, as_of: _dt.date,
                            markets: Sequence[str] = MARKETS, n: int = TOP_N, require: str = "any",
                            job: str = "market_report_publication") -> DataFrame:
    """Evaluate the freshness gate; when it passes, write one extract per market.

    Returns the rows written (empty when the gate holds publication back). The gate
    outcome is recorded in the status history either way.
    """
    spark = sources.spark
    facts = {"txn_fact": sources.txn_fact, "publisher_earnings": sources.publisher_earnings,
             "click_fact": sources.click_fact}
    gate = freshness_gate(source_freshness(facts, as_of), as_of, require=require).first()
    ready = bool(gate["ready"])
    record(spark, status_path, job, as_of, "gate", "ready" if ready else "not_ready",
           f"stale_sources={gate['stale_sources']}")
    if not ready:
        return spark.createDataFrame([], MARKET_REPORT)
    totals = publisher_quarter_totals(perf, sources.publisher_accounts, sources.publisher_models,
                                      sources.retail_calendar, as_of)
    report = market_report(totals, sources.market_programs, n=n, only=markets)
    write_market_extracts(report, extracts_path, markets)
    record(spark, status_path, job, as_of, "extracts", "written", ",".join(markets))
    return read_extracts(spark, extracts_path, markets)
