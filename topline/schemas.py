"""Declared schemas of the source tables and of the stored result tables.

Sources are read with these schemas so that no job infers a schema from the files,
and result tables are bound to them by column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_TOTAL = T.DecimalType(38, 2)


_TYPES = {
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(18,2)": MONEY,
    "decimal(28,2)": MONEY_SUM,
    "decimal(38,2)": MONEY_TOTAL,
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``name type`` pairs separated by ';'."""
    fields = []
    for item in spec.split(";"):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


TXN_FACT = _schema(
    "dt date;program_id int;publisher_id bigint;trans_id bigint;item_id bigint;seller_id bigint;channel_id int;device_type_id int;igmb decimal(18,2);irev decimal(18,2);trans_ts timestamp;load_ts timestamp"
)
PUBLISHER_EARNINGS = _schema(
    "earning_id bigint;dt date;program_id int;publisher_id bigint;earning_type string;earnings_usd decimal(18,2);load_ts timestamp"
)
CLICK_FACT = _schema(
    "click_id bigint;click_ts timestamp;dt date;program_id int;publisher_id bigint;reason_cd int;referrer_host string"
)
PUBLISHER_ACCOUNTS = _schema(
    "publisher_id bigint;company_name string;country_cd string;status string;created_ts timestamp"
)
PUBLISHER_MODELS = _schema(
    "publisher_id bigint;bm string;sub_bm string;updated_dt date"
)
SELLER_ACCOUNTS = _schema(
    "seller_id bigint;site_id int;designation_id int;reg_dt date"
)
SELLER_SEGMENT_HIST = _schema(
    "seller_id bigint;beg_dt date;end_dt date;group_cd int;segment_cd int"
)
PUBLISHER_PERF = _schema(
    "dt date;program_id int;publisher_id bigint;trans_desktop bigint;trans_mobile bigint;igmb_desktop decimal(28,2);igmb_mobile decimal(28,2);spend decimal(28,2);clicks bigint;irev_desktop decimal(28,2);irev_mobile decimal(28,2)"
)
B2C_PERF = _schema(
    "program_id int;publisher_id bigint;dt date;igmb decimal(28,2);irev decimal(28,2);trans bigint"
)
RETAIL_CALENDAR = _schema(
    "cal_dt date;day_of_week int;retail_week_beg_dt date;retail_week_end_dt date;month_id int;qtr_id int;qtr_beg_dt date;qtr_end_dt date;year_id int"
)
MARKET_PROGRAMS = _schema(
    "market string;program_id int"
)
REPORT_CONTROL = _schema(
    "report string;watermark_dt date;updated_ts timestamp"
)
PUBLISHER_MODEL_LOG = _schema(
    "publisher_id bigint;bm string;sub_bm string;updated_dt date"
)
REFRESH_RUNS = _schema(
    "run_dt date;started_ts timestamp;finished_ts timestamp;outcome string"
)

PUBLISHER_RANKING = _schema(
    "program_id int;publisher_id bigint;company_name string;bm string;sub_bm string;end_dt date;igmb decimal(38,2);rk int"
)
MARKET_REPORT = _schema(
    "market string;publisher_id bigint;company_name string;bm string;sub_bm string;end_dt date;igmb decimal(38,2);rk int"
)
WEEKLY_TOP = _schema(
    "market string;rk int;publisher_id bigint;company_name string;bm string;sub_bm string;period string;igmb decimal(28,2);trans bigint;spend decimal(28,2);clicks bigint;b2c_igmb decimal(28,2)"
)
RUN_STATUS = _schema(
    "job string;as_of date;step string;outcome string;detail string;recorded_ts timestamp"
)
REPORT_RUN = _schema(
    "run int;data_dt date;due_dt date;ready boolean;rebuilt boolean;ranked_through date;next_due_dt date"
)

TABLES: dict[str, T.StructType] = {
    "txn_fact": TXN_FACT,
    "publisher_earnings": PUBLISHER_EARNINGS,
    "click_fact": CLICK_FACT,
    "publisher_accounts": PUBLISHER_ACCOUNTS,
    "publisher_models": PUBLISHER_MODELS,
    "seller_accounts": SELLER_ACCOUNTS,
    "seller_segment_hist": SELLER_SEGMENT_HIST,
    "publisher_perf": PUBLISHER_PERF,
    "b2c_perf": B2C_PERF,
    "retail_calendar": RETAIL_CALENDAR,
    "market_programs": MARKET_PROGRAMS,
    "report_control": REPORT_CONTROL,
    "publisher_model_log": PUBLISHER_MODEL_LOG,
    "refresh_runs": REFRESH_RUNS,
}

# Layouts of the stored daily tables, in their column order.
DAILY_COLUMNS: tuple[str, ...] = tuple(PUBLISHER_PERF.fieldNames())
B2C_COLUMNS: tuple[str, ...] = tuple(B2C_PERF.fieldNames())
RANKING_COLUMNS: tuple[str, ...] = tuple(PUBLISHER_RANKING.fieldNames())
