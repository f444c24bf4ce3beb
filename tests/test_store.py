"""Restatement, replacement and extracts of the stored tables, in fresh folders."""

import datetime as dt
import os
import subprocess
import sys
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from topline import schemas
from topline.plans.publication import extract_folders, read_extracts
from topline.session import scratch_dir
from topline.sources.store import StoredTable, VersionedTable, read_watermarks, write_market_extracts

AS_OF = dt.date(2018, 2, 26)


def day(n_back):
    return AS_OF - dt.timedelta(days=n_back)


def _rows(spark, spec):
    z = D("0")
    return spark.createDataFrame([(d, 1, 7, 0, 0, D(str(v)), z, z, 0, z, z) for d, v in spec], schemas.PUBLISHER_PERF)


def _table(spark):
    base = scratch_dir(spark, "store-test")
    return StoredTable(spark, f"daily_{uuid.uuid4().hex[:8]}", f"{base}/daily", schemas.PUBLISHER_PERF, "dt"), base


def test_restate_replaces_windows_only(spark):
    table, base = _table(spark)
    table.replace(_rows(spark, [(day(1), 1), (day(2), 2), (day(50), 50)]))
    fresh = _rows(spark, [(day(1), 10), (day(60), 60)])
    for run in range(2):
        stats = table.restate(fresh, AS_OF, ((0, 40), (90, 100), (365, 375)), f"{base}/staging-{run}")
        got = sorted((r.dt, r.igmb_desktop) for r in table.read().collect())
        assert got == [(day(50), D("50.00")), (day(1), D("10.00"))]
    assert stats == {"fresh_dates": 1, "emptied_dates": 0}


def test_replace_binds_by_name(spark):
    table, _ = _table(spark)
    df = _rows(spark, [(day(3), 3)])
    table.replace(df.select(*reversed(df.columns)))
    assert table.read().columns == list(schemas.DAILY_COLUMNS)
    assert table.read().first().igmb_desktop == D("3.00")


def test_extracts_replace_requested_markets_only(spark):
    base = scratch_dir(spark, "extract-test")
    rows = [(m, k, "a", "x", "y", day(1), D("1"), 1) for k, m in enumerate(("ES", "FR", "IT"))]
    df = spark.createDataFrame(rows, schemas.MARKET_REPORT)
    assert read_extracts(spark, base).count() == 0
    write_market_extracts(df, base, ["ES", "FR", "IT"])
    write_market_extracts(df.where(F.col("market") == "ES"), base, ["ES", "FR"])
    assert {r.market for r in read_extracts(spark, base).collect()} == {"ES", "IT"}


def test_each_market_has_a_folder_of_its_own(spark, tmp_path):
    """In the second run FR has no rows, and IT isn't asked for."""
    base = str(tmp_path)
    df = spark.createDataFrame([(m, k, "a", "x", "y", day(1), D(k), 1) for k in (1, 2) for m in ("ES", "FR", "IT")], schemas.MARKET_REPORT)
    write_market_extracts(df, base, ["ES", "FR", "IT"])
    first = extract_folders(spark, base)
    write_market_extracts(df.where("market <> 'FR' and publisher_id = 2"), base, ["ES", "FR"])
    second = extract_folders(spark, base)
    assert sorted(second) == ["ES", "FR", "IT"] and second["IT"] == first["IT"] and second["ES"] != first["ES"]
    rows = {m: [r.publisher_id for r in spark.read.parquet(f).orderBy("publisher_id").collect()] for m, f in second.items()}
    assert rows == {"ES": [2], "FR": [], "IT": [1, 2]}
    assert {os.path.basename(f) for f in second.values()} == {"market=ES", "market=FR", "market=IT"}
    assert sorted(os.listdir(os.path.dirname(second["ES"]))) == ["._SUCCESS.crc", "_SUCCESS", "market=ES", "market=FR"]
    assert sorted((r.market, r.publisher_id) for r in read_extracts(spark, base).collect()) == [("ES", 2), ("IT", 1), ("IT", 2)]
    with pytest.raises(ValueError):
        write_market_extracts(df, base, ["../ES"])


def test_failed_replace_keeps_the_old_rows(spark):
    table, base = _table(spark)
    versioned = VersionedTable(spark, f"{base}/versioned", schemas.PUBLISHER_PERF)
    good = _rows(spark, [(day(1), 1), (day(500), 2)])
    bad = good.withColumn("clicks", F.raise_error(F.lit("broken on purpose")).cast("long"))
    for stored in (table, versioned):
        stored.replace(good)
        with pytest.raises(Exception, match="broken on purpose"):
            stored.replace(bad)
        assert stored.read().count() == 2
        stored.replace(good.where(F.col("dt") == day(1)))
        assert [r.dt for r in stored.read().collect()] == [day(1)]


SECOND_PROCESS = """
import datetime as dt, sys
from decimal import Decimal as D
from topline import schemas
from topline.session import build_session
from topline.sources.store import StoredTable
spark = build_session("local[2]", extra_conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1] + "/w"})
table = StoredTable(spark, "daily", sys.argv[1] + "/daily", schemas.PUBLISHER_PERF)
z = D("0")
rows = [(dt.date.fromisoformat(d), 1, 7, 0, 0, D(v), z, z, 0, z, z) for d, v in (x.split("=") for x in sys.argv[3:])]
fresh = spark.createDataFrame(rows, schemas.PUBLISHER_PERF)
if sys.argv[2] == "seed":
    table.replace(fresh)
else:
    table.restate(fresh, dt.date(2018, 2, 26), ((0, 40),), sys.argv[1] + "/staging")
print("ROWS", sorted((r.dt.isoformat(), int(r.igmb_desktop)) for r in table.read().collect()))
"""


def test_table_survives_a_new_process(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def run(*args):
        done = subprocess.run([sys.executable, "-c", SECOND_PROCESS, str(tmp_path), *args], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": root}, cwd=tmp_path, check=True)
        return done.stdout.split("ROWS ")[1].strip()

    run("seed", "2017-06-01=1", "2018-02-20=2", "2018-02-21=3")
    assert run("restate", "2018-02-20=9") == str([("2017-06-01", 1), ("2018-02-20", 9)])


def test_current_watermark_uses_latest_update(spark):
    rows = [("r", dt.date(2018, 1, 1), dt.datetime(2018, 1, 2)), ("r", dt.date(2017, 1, 1), dt.datetime(2018, 1, 1))]
    control = spark.createDataFrame(rows, schemas.REPORT_CONTROL)
    assert read_watermarks(control).first().watermark_dt == dt.date(2018, 1, 1)
