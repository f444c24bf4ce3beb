-- Rows per source and business date, and how many were loaded two or more UTC days later.
WITH r AS MATERIALIZED (
    SELECT 'txn_fact' AS source, dt, CAST(load_ts AT TIME ZONE 'UTC' AS DATE) - dt AS lag FROM txn_fact
    UNION ALL
    SELECT 'publisher_earnings', dt, CAST(load_ts AT TIME ZONE 'UTC' AS DATE) - dt FROM publisher_earnings
)
SELECT source, dt, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(CASE WHEN lag >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY source, dt
