-- Calendar dates in the three trailing windows of the 2018-02-26 run.
SELECT cal_dt AS dt,
       CAST(CASE WHEN cal_dt >= DATE '2018-01-17' THEN 1 WHEN cal_dt >= DATE '2017-11-18' THEN 2 ELSE 3 END AS INTEGER) AS window_id,
       CAST(DATE '2018-02-26' - cal_dt AS INTEGER) AS days_back
FROM retail_calendar
WHERE cal_dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26'
   OR cal_dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28'
   OR cal_dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26'
