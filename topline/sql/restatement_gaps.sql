-- Late rows that every run missed: no run that saw the row covered its date.
WITH runs AS (
    SELECT run_dt, started_ts FROM refresh_runs WHERE outcome IS DISTINCT FROM 'FAILED'
    UNION SELECT DATE '2018-02-26', TIMESTAMP '9999-01-01'
), facts AS (
    SELECT 'txn_fact' AS source, dt, load_ts, igmb AS amount FROM txn_fact WHERE channel_id = 6
    UNION ALL SELECT 'publisher_earnings', dt, load_ts, earnings_usd FROM publisher_earnings
), grouped AS (
    SELECT source, dt, load_ts, COUNT(*) AS n, SUM(COALESCE(amount, 0)) AS amount FROM facts GROUP BY ALL
), missed AS (
    SELECT * FROM grouped g WHERE NOT EXISTS (
        SELECT 1 FROM runs r WHERE g.load_ts < r.started_ts
          AND (r.run_dt - g.dt BETWEEN 0 AND 40 OR r.run_dt - g.dt BETWEEN 90 AND 100 OR r.run_dt - g.dt BETWEEN 365 AND 375))
), ahead AS (
    SELECT CAST(DATE '2018-02-26' + CAST(k AS INTEGER) AS DATE) AS day FROM range(1, 800) t(k)
)
SELECT source, dt, CAST(SUM(n) AS BIGINT) AS missed_rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS missed_amount,
       (SELECT MIN(day) FROM ahead WHERE day - m.dt BETWEEN 0 AND 40 OR day - m.dt BETWEEN 90 AND 100 OR day - m.dt BETWEEN 365 AND 375) AS next_window_dt
FROM missed m GROUP BY source, dt
