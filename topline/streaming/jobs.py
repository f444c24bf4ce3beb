"""Streaming jobs over a folder of feeds: run to the end of the available files, return the table.

Each call starts from the given checkpoint folder, so a stopped job resumes where it
stopped; with a new folder it processes every file once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topline import schemas
from topline.config import DAILY_KEY
from topline.session import scratch_dir
from topline.sources.tables import Tables
from topline.streaming import feeds
from topline.streaming.sink import UpdateLog, start

K = list(DAILY_KEY)
DEVICE = ["dt", "program_id", "publisher_id", "trans_desktop", "trans_mobile", "igmb_desktop", "igmb_mobile",
          "irev_desktop", "irev_mobile"]


def feed_location(root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter of feed ``name`` below ``root``.

    A feed is normally the folder ``{root}/{name}.parquet`` receiving new files; a single
    local file of that name is streamed from ``root`` with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    local = path.removeprefix("file:")
    if ("://" not in path or path.startswith("file:")) and os.path.isfile(local):
        return root, f"{name}.parquet"
    return path, None


def _feed(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    folder, glob = feed_location(root, name)
    return feeds.read_feed(spark, folder, name, file_glob=glob, max_files_per_trigger=max_files)


def run_to_end(spark: SparkSession, build: Callable[[], DataFrame], key: list[str], columns: list[str], name: str,
               workdir: str | None = None) -> DataFrame:
    """Process every available file, then return the current table of the job."""
    base = workdir or scratch_dir(spark, name)
    log = UpdateLog(f"{base}/table", key)
    query = start(build(), log, f"{base}/checkpoint", f"{name}_{abs(hash(base)) % 10**8}")
    query.awaitTermination()
    return log.current(spark, columns)


def clicks_daily_stream(spark: SparkSession, root: str, workdir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Valid clicks per key, kept up to date over the click feed."""
    return run_to_end(spark, lambda: feeds.clicks_updates(_feed(spark, root, "click_fact", max_files)),
                      K, [*K, "clicks"], "clicks_daily_stream", workdir)


def spend_daily_stream(spark: SparkSession, root: str, workdir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Spend per key, kept up to date over the earnings feed."""
    return run_to_end(spark, lambda: feeds.spend_updates(_feed(spark, root, "publisher_earnings", max_files)),
                      K, [*K, "spend"], "spend_daily_stream", workdir)


def device_daily_stream(spark: SparkSession, root: str, workdir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Device split per key, kept up to date over the transaction feed."""
    return run_to_end(spark, lambda: feeds.device_updates(_feed(spark, root, "txn_fact", max_files)),
                      K, DEVICE, "device_daily_stream", workdir)


def b2c_daily_stream(spark: SparkSession, root: str, workdir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """B2C rollup per key over the transaction feed and the seller tables as they stand."""
    t = Tables(spark, root)
    return run_to_end(
        spark, lambda: feeds.b2c_updates(_feed(spark, root, "txn_fact", max_files), t.seller_accounts,
                                         t.seller_segment_hist),
        K, ["program_id", "publisher_id", "dt", "igmb", "irev", "trans"], "b2c_daily_stream", workdir)


def publisher_daily_stream(spark: SparkSession, root: str, workdir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Zero-filled daily publisher table over the three feeds."""
    return run_to_end(
        spark, lambda: feeds.publisher_daily_updates(_feed(spark, root, "txn_fact", max_files),
                                                     _feed(spark, root, "publisher_earnings", max_files),
                                                     _feed(spark, root, "click_fact", max_files)),
        K, list(schemas.DAILY_COLUMNS), "publisher_daily_stream", workdir)


def freshness_monitor_stream(spark: SparkSession, root: str, workdir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Latest business date and row count of each fact feed."""
    names = ["txn_fact", "publisher_earnings", "click_fact"]
    return run_to_end(spark, lambda: feeds.freshness_updates({n: _feed(spark, root, n, max_files) for n in names}),
                      ["source"], ["source", "latest_dt", "row_count"], "freshness_monitor_stream", workdir)
