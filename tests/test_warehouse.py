"""Source tables from the catalog or a database, and the jobs that make up for missed runs."""

import datetime as dt
import uuid

import pytest

import compare
from topline import schemas
from topline.operators.merge import publisher_daily
from topline.sources import tables

MONDAY = dt.date(2018, 2, 26)


def test_database_columns_are_bound_by_name_and_cast(spark, monkeypatch):
    """A database gives other types, more columns, upper case and another order. Reading itself is replaced here."""
    asked = []

    def read(spark, url, table, column, first, last, partitions, properties):
        asked.append((url, table, column, first, last, partitions, properties))
        return spark.createDataFrame([("7", "x", "2018-02-01", 5, "1.5", 3, "CPA", None)], "PUBLISHER_ID string, extra string, DT string, EARNING_ID int, "
                                     "EARNINGS_USD string, PROGRAM_ID int, EARNING_TYPE string, LOAD_TS timestamp")

    monkeypatch.setattr(tables, "read_jdbc", read)
    source = tables.JdbcTables(spark, "jdbc:some:url", "2018-01-01", "2018-02-28", 4, {"user": "u"}, {"publisher_earnings": "FIN.EARNINGS"})
    rows = source.publisher_earnings
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in schemas.PUBLISHER_EARNINGS]
    assert (rows.first().publisher_id, rows.first().dt) == (7, dt.date(2018, 2, 1))
    assert asked == [("jdbc:some:url", "FIN.EARNINGS", "dt", "2018-01-01", "2018-02-28", 4, {"user": "u"})]
    with pytest.raises(ValueError, match="missing columns"):
        source.txn_fact
