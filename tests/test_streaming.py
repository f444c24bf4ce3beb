"""Streaming tables: a stop and restart from the checkpoint neither loses nor repeats rows."""

import datetime as dt
from decimal import Decimal as D

import compare
from topline import schemas
from topline.operators import rollups
from topline.session import scratch_dir
from topline.streaming import jobs


def _txn(spark, n, start):
    ts = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(start, start + n):
        rows.append((dt.date(2018, 1, 1 + i % 5), 11 + i % 2, None if i % 7 == 0 else i % 3, i // 2, i % 2, i,
                     6, None if i % 4 == 0 else 2 + i % 3, D(i), None if i % 5 == 0 else D(1), ts, ts))
    return spark.createDataFrame(rows, schemas.TXN_FACT)


def test_device_stream_survives_restart(spark):
    base = scratch_dir(spark, "stream-test")
    root = f"{base}/feeds"
    feed = f"{root}/txn_fact.parquet"
    # Later batches repeat and overlap earlier rows, as repeated deliveries do.
    batches = [_txn(spark, 40, 0), _txn(spark, 40, 20), _txn(spark, 30, 0)]
    batches[0].coalesce(2).write.parquet(feed)
    first = jobs.device_daily_stream(spark, root, workdir=f"{base}/work", max_files=1)
    assert first.count() > 0
    for b in batches[1:]:
        b.coalesce(2).write.mode("append").parquet(feed)
    again = jobs.device_daily_stream(spark, root, workdir=f"{base}/work", max_files=1)
    allrows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = rollups.device_daily(allrows, None, None)
    assert compare.rows_of_spark(again) == compare.rows_of_spark(want)
