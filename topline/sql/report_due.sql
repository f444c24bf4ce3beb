-- Due once the latest performance date reaches the current weekly watermark.
WITH dd AS MATERIALIZED (SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16'),
wm AS MATERIALIZED (SELECT ARG_MAX(watermark_dt, updated_ts) AS due_dt FROM report_control WHERE report = 'weekly_top')
SELECT dd.data_dt, wm.due_dt, COALESCE(dd.data_dt >= wm.due_dt, FALSE) AS ready FROM dd, wm
