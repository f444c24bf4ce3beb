"""Quarterly publisher ranking and the per-market leader lists.

Performance rows are selected by an equi-join on the calendar dates of the chosen
quarter(s) (a broadcast of at most one row per calendar day), which on a table
partitioned by ``dt`` also lets dynamic partition pruning skip every other date.

Totals are pre-aggregated per (programme, publisher) before the label joins, so the
joins see one row per publisher and programme instead of one per day; a repeated
label row still multiplies the total exactly as a join before the sum would.
The rank window then runs on these aggregated rows only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.config import LOOKBACK_DAYS, TOP_N, UNATTRIBUTED_PUBLISHER, UNKNOWN_LABEL
from topline.operators.periods import data_date, previous_quarter, quarter_dates, with_calendar
from topline.schemas import MONEY_TOTAL
from topline.session import shared_root

LABELS = ["company_name", "bm", "sub_bm"]
RANKING_COLUMNS = ["program_id", "publisher_id", "company_name", "bm", "sub_bm", "end_dt", "igmb", "rk"]
MARKET_COLUMNS = ["market", "publisher_id", "company_name", "bm", "sub_bm", "end_dt", "igmb", "rk"]


def rank_order() -> list[Column]:
    """iGMB descending; ties by publisher id, then the labels, ascending with nulls first."""
    return [F.col("igmb").desc_nulls_last(), F.col("publisher_id").asc_nulls_first(),
            F.col("company_name").asc_nulls_first(), F.col("bm").asc_nulls_first(),
            F.col("sub_bm").asc_nulls_first()]


def rank_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Number rows 1, 2, ... within each partition by :func:`rank_order`, with no gaps or repeats."""
    w = Window.partitionBy(*partition_cols).orderBy(*rank_order())
    return df.withColumn("rk", F.row_number().over(w).cast("int"))


def rank_by_ranges(df: DataFrame, partition_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The ranks of :func:`rank_within`, computed without holding a whole group in one task.

    Rows are range-partitioned on (group, rank order), so each partition holds a
    contiguous slice of the global order and a large group spreads over many tasks. The
    input is the aggregated totals, and this step materialises it once. Each
    row is numbered within its slice, and each slice's offset is the number of rows of the
    same group in earlier slices, taken from a count table with one row per group and
    slice (bounded by the partition count, so it is broadcast).
    """
    groups = list(partition_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    # The slice of each row is fixed once, in a checkpoint in the shared folder: a
    # recomputed range exchange may sample other bounds, and both the numbering and the
    # counts below must see the same slices.
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in groups], *rank_order())
              .withColumn("_slice", F.spark_partition_id())).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*rank_order())))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(*[F.col(c).alias(f"_g_{c}") for c in groups], F.col("_slice").alias("_g_slice"), "_offset"))
    cond = F.col("_slice") == F.col("_g_slice")
    for c in groups:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = local.join(F.broadcast(offsets), cond)
    return joined.withColumn("rk", (F.col("_local") + F.col("_offset")).cast("int")).select(*df.columns, "rk")


def labelled_totals(rows: DataFrame, accounts: DataFrame, models: DataFrame, group_cols: Sequence[str] = (),
                    unattributed: int = UNATTRIBUTED_PUBLISHER, unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """iGMB total (desktop plus mobile, nulls as 0) and last active date per publisher and labels.

    Every account row and every business-model row of a publisher joins its rows;
    without one, the company name is null and the model labels are ``unknown``. Labels
    are kept exactly as stored. Publisher ``unattributed`` and null publishers are dropped.
    """
    group = list(group_cols)
    pre = publisher_totals(rows, group, unattributed)
    return _per_label(pre.join(models.select("publisher_id", "bm", "sub_bm"), "publisher_id", "left"), accounts, group, unknown)


def publisher_totals(rows: DataFrame, group: Sequence[str], unattributed: int = UNATTRIBUTED_PUBLISHER) -> DataFrame:
    """iGMB total and last active date per programme and publisher, before any label."""
    return (rows.where(F.col("publisher_id") != F.lit(unattributed))
            .groupBy(*group, "program_id", "publisher_id")
            .agg(F.max("dt").alias("end_dt"),
                 (F.sum(F.coalesce(F.col("igmb_desktop"), F.lit(0)))
                  + F.sum(F.coalesce(F.col("igmb_mobile"), F.lit(0)))).alias("igmb")))


def _per_label(totals: DataFrame, accounts: DataFrame, group: Sequence[str], unknown: str) -> DataFrame:
    labelled = totals.join(accounts.select("publisher_id", "company_name"), "publisher_id", "left")
    return labelled.groupBy(
        *group, "program_id", "publisher_id", "company_name",
        F.coalesce(F.col("bm"), F.lit(unknown)).alias("bm"),
        F.coalesce(F.col("sub_bm"), F.lit(unknown)).alias("sub_bm"),
    ).agg(F.max("end_dt").alias("end_dt"), F.sum("igmb").cast(MONEY_TOTAL).alias("igmb"))


def _rows_of(perf: DataFrame, dates: DataFrame) -> DataFrame:
    return perf.join(F.broadcast(dates), F.col("dt") == F.col("cal_dt")).drop("cal_dt")


def previous_quarter_of(perf: DataFrame, calendar: DataFrame, as_of: _dt.date,
                        lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: the quarter before the one holding the latest performance date."""
    return previous_quarter(calendar, data_date(perf, as_of, lookback))


def publisher_quarter_totals(perf: DataFrame, accounts: DataFrame, models: DataFrame, calendar: DataFrame,
                             as_of: _dt.date, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Labelled previous-quarter totals per programme and publisher, before ranking."""
    prev = previous_quarter_of(perf, calendar, as_of, lookback).select("qtr_id")
    rows = _rows_of(perf, quarter_dates(calendar, prev)).drop("qtr_id")
    return labelled_totals(rows, accounts, models).select(*RANKING_COLUMNS[:-1])


def publisher_ranking(perf: DataFrame, accounts: DataFrame, models: DataFrame, calendar: DataFrame,
                      as_of: _dt.date, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Every labelled publisher ranked within its programme by previous-quarter iGMB."""
    totals = publisher_quarter_totals(perf, accounts, models, calendar, as_of, lookback)
    return rank_by_ranges(totals, ["program_id"]).select(*RANKING_COLUMNS)


def top_publishers(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` ranks of each programme from the quarter totals.

    Planned as a per-group limit: each task keeps at most ``n`` rows per programme before
    the shuffle, so no task sees more than ``n`` times the number of input partitions.
    """
    return rank_within(totals, ["program_id"]).where(F.col("rk") <= F.lit(n)).select(*RANKING_COLUMNS)


def market_report(ranking: DataFrame, markets: DataFrame, n: int | None = TOP_N,
                  only: Sequence[str] | None = None) -> DataFrame:
    """Leading publishers per market, a market summing the full ranking of its programmes.

    ``ranking`` may be the ranking or the quarter totals it ranks (only the totals are
    used). ``markets`` maps market to programme (many to many); repeated pairs count once.
    """
    pairs = markets.select("market", "program_id").distinct()
    if only is not None:
        pairs = pairs.where(F.col("market").isin(*only))
    summed = (ranking.join(F.broadcast(pairs), "program_id")
              .groupBy("market", "publisher_id", *LABELS)
              .agg(F.max("end_dt").alias("end_dt"), F.sum("igmb").cast(MONEY_TOTAL).alias("igmb")))
    if n is None:
        return rank_by_ranges(summed, ["market"]).select(*MARKET_COLUMNS)
    return rank_within(summed, ["market"]).where(F.col("rk") <= F.lit(n)).select(*MARKET_COLUMNS)


def ranking_history(perf: DataFrame, accounts: DataFrame, models: DataFrame, calendar: DataFrame) -> DataFrame:
    """The ranking of every quarter that has performance rows, partial quarters included."""
    rows = with_calendar(perf, calendar, ["qtr_id"]).where(F.col("qtr_id").isNotNull())
    totals = labelled_totals(rows, accounts, models, group_cols=["qtr_id"])
    return rank_by_ranges(totals, ["qtr_id", "program_id"]).select("qtr_id", *RANKING_COLUMNS)


def rank_movement(perf: DataFrame, accounts: DataFrame, models: DataFrame, calendar: DataFrame,
                  as_of: _dt.date, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Rank change of each publisher ranked in the previous quarter against the quarter before."""
    prev = previous_quarter_of(perf, calendar, as_of, lookback)
    chosen = (prev.select("qtr_id", F.lit("current").alias("period"))
              .unionByName(prev.select((F.col("qtr_id") - 1).alias("qtr_id"), F.lit("prior").alias("period"))))
    rows = _rows_of(perf, quarter_dates(calendar, chosen)).drop("qtr_id")
    ranked = rank_by_ranges(labelled_totals(rows, accounts, models, group_cols=["period"]), ["period", "program_id"])
    keys = ["program_id", "publisher_id", *LABELS]
    cur = ranked.where(F.col("period") == "current").select(*keys, "igmb", "rk")
    prior = ranked.where(F.col("period") == "prior").select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], F.col("igmb").alias("prior_igmb"), F.col("rk").alias("prior_rk"))
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = part if cond is None else cond & part
    joined = cur.join(prior, cond, "left")
    return joined.select(*keys, "igmb", "rk", "prior_igmb", "prior_rk",
                         (F.col("prior_rk") - F.col("rk")).cast("int").alias("rk_change"))


def label_changes(perf: DataFrame, accounts: DataFrame, model_log: DataFrame, calendar: DataFrame,
                  unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Ranking rows whose business-model label differs from the quarter before, with the earlier row's values.

    Each quarter is ranked with the labels that held on its last day. The log is joined to the totals of a
    quarter, and the latest entry up to that day wins. An earlier row is found by looking one row back within
    (programme, publisher, company), which needs no self-join.
    """
    rows = with_calendar(perf, calendar, ["qtr_id", "qtr_end_dt"]).where(F.col("qtr_id").isNotNull())
    totals = publisher_totals(rows, ["qtr_id", "qtr_end_dt"])
    entries = model_log.select(F.col("publisher_id").alias("_publisher_id"), "updated_dt", "bm", "sub_bm")
    held = (F.col("publisher_id") == F.col("_publisher_id")) & (F.col("updated_dt") <= F.col("qtr_end_dt"))
    labels = (totals.join(entries, held, "left").groupBy(*totals.columns)
              .agg(F.max(F.struct("updated_dt", "bm", "sub_bm")).alias("label"))
              .select(*totals.columns, "label.bm", "label.sub_bm"))
    ranked = rank_by_ranges(_per_label(labels, accounts, ["qtr_id"], unknown), ["qtr_id", "program_id"])
    one_back = Window.partitionBy("program_id", "publisher_id", "company_name").orderBy("qtr_id")
    earlier = F.lag(F.struct("qtr_id", "bm", "sub_bm", "igmb", "rk")).over(one_back)
    changed = (F.col("bm") != F.col("prior.bm")) | (F.col("sub_bm") != F.col("prior.sub_bm"))
    return (ranked.withColumn("prior", earlier).where((F.col("prior.qtr_id") == F.col("qtr_id") - 1) & changed)
            .select("qtr_id", "program_id", "publisher_id", "company_name", F.col("prior.bm").alias("prior_bm"),
                    F.col("prior.sub_bm").alias("prior_sub_bm"), "bm", "sub_bm", F.col("prior.igmb").alias("prior_igmb"),
                    "igmb", F.col("prior.rk").alias("prior_rk"), "rk"))


def top_list_audit(perf: DataFrame, accounts: DataFrame, models: DataFrame, calendar: DataFrame, markets: DataFrame,
                   as_of: _dt.date, lookback: int = LOOKBACK_DAYS, n: int = TOP_N) -> DataFrame:
    """The published leaders of each market against the order by true sales.

    Repeated account or label rows multiply a publisher's published total or list it twice. ``undue`` publishers are
    listed only for that, ``missed`` ones were pushed out, and ``kept`` ones belong there.
    """
    prev = previous_quarter_of(perf, calendar, as_of, lookback).select("qtr_id")
    totals = publisher_totals(_rows_of(perf, quarter_dates(calendar, prev)), [])
    bare = totals.withColumns({c: F.lit(None).cast("string") for c in LABELS})
    true = market_report(bare, markets, n=None).select("market", "publisher_id", F.col("igmb").alias("true_igmb"), F.col("rk").alias("true_rk"))
    published = market_report(publisher_quarter_totals(perf, accounts, models, calendar, as_of, lookback), markets, n)
    listed = published.groupBy(F.col("market").alias("_market"), F.col("publisher_id").alias("_publisher_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("igmb").cast(MONEY_TOTAL).alias("reported_igmb"), F.min("rk").alias("reported_rk"))
    same = F.col("market").eqNullSafe(F.col("_market")) & (F.col("publisher_id") == F.col("_publisher_id"))
    leads = F.col("true_rk") <= n
    status = F.when(leads & F.col("rows").isNotNull(), "kept").when(leads, "missed").otherwise("undue")
    return true.join(F.broadcast(listed), same, "left").where(leads | F.col("rows").isNotNull()).select(  # n rows a market at most
        "market", F.col("publisher_id").cast("bigint").alias("publisher_id"), status.alias("status"), "true_igmb", "true_rk",
        F.coalesce("rows", F.lit(0)).alias("reported_rows"), "reported_igmb", "reported_rk")
