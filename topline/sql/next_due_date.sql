-- Saturday ending the retail week of the day after the latest performance date.
WITH dd AS MATERIALIZED (SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16')
SELECT dd.data_dt,
       (SELECT c.retail_week_beg_dt + 6 FROM retail_calendar c WHERE c.cal_dt = dd.data_dt + 1) AS next_due_dt
FROM dd
