-- Rebuild when the previous quarter ends after the date the stored ranking covers.
WITH dd AS MATERIALIZED (SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16'),
pid AS MATERIALIZED (SELECT (SELECT c.qtr_id - 1 FROM retail_calendar c WHERE c.cal_dt = (SELECT data_dt FROM dd)) AS qtr_id),
pq AS MATERIALIZED (
    SELECT CAST(pid.qtr_id AS INTEGER) AS qtr_id,
           (SELECT MIN(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_beg_dt,
           (SELECT MAX(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_end_dt
    FROM pid
),
rt AS MATERIALIZED (SELECT ARG_MAX(watermark_dt, updated_ts) AS ranked_through FROM report_control WHERE report = 'ranking')
SELECT pq.qtr_end_dt, rt.ranked_through,
       CASE WHEN pq.qtr_end_dt IS NULL THEN FALSE WHEN rt.ranked_through IS NULL THEN TRUE
            ELSE pq.qtr_end_dt > rt.ranked_through END AS rebuild
FROM pq, rt
