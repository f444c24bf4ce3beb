-- The quarter whose id is one less than the quarter of the latest performance date.
WITH dd AS MATERIALIZED (SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16'),
pid AS MATERIALIZED (SELECT (SELECT c.qtr_id - 1 FROM retail_calendar c WHERE c.cal_dt = (SELECT data_dt FROM dd)) AS qtr_id),
pq AS MATERIALIZED (
    SELECT CAST(pid.qtr_id AS INTEGER) AS qtr_id,
           (SELECT MIN(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_beg_dt,
           (SELECT MAX(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_end_dt
    FROM pid
)
SELECT qtr_id, qtr_beg_dt, qtr_end_dt FROM pq
