-- Stored daily rows against a recomputation over every date, per programme and calendar month.
WITH s AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(COALESCE(earnings_usd, 0)) AS spend
    FROM publisher_earnings GROUP BY dt, program_id, publisher_id
), c AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, COUNT(click_id) AS clicks
    FROM click_fact WHERE reason_cd = 0 GROUP BY dt, program_id, publisher_id
), r AS MATERIALIZED (
    SELECT *, COALESCE(device_type_id IN (2, 3), FALSE) AS mob
    FROM txn_fact WHERE channel_id = 6
), d AS MATERIALIZED (
    SELECT dt, program_id, publisher_id,
           COUNT(DISTINCT CASE WHEN NOT mob THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END) AS trans_desktop,
           COUNT(DISTINCT CASE WHEN mob THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END) AS trans_mobile,
           SUM(CASE WHEN mob THEN 0 ELSE igmb END) AS igmb_desktop, SUM(CASE WHEN mob THEN igmb ELSE 0 END) AS igmb_mobile,
           SUM(CASE WHEN mob THEN 0 ELSE irev END) AS irev_desktop, SUM(CASE WHEN mob THEN irev ELSE 0 END) AS irev_mobile
    FROM r GROUP BY dt, program_id, publisher_id
),
k AS MATERIALIZED (
    SELECT dt, program_id, publisher_id FROM s UNION SELECT dt, program_id, publisher_id FROM c
    UNION SELECT dt, program_id, publisher_id FROM d
),
fresh AS MATERIALIZED (
    SELECT k.dt, k.program_id, k.publisher_id,
       CAST(COALESCE(d.trans_desktop, 0) AS BIGINT) AS trans_desktop,
       CAST(COALESCE(d.trans_mobile, 0) AS BIGINT) AS trans_mobile,
       CAST(COALESCE(d.igmb_desktop, 0) AS DECIMAL(28,2)) AS igmb_desktop,
       CAST(COALESCE(d.igmb_mobile, 0) AS DECIMAL(28,2)) AS igmb_mobile,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)) AS spend,
       CAST(COALESCE(c.clicks, 0) AS BIGINT) AS clicks,
       CAST(COALESCE(d.irev_desktop, 0) AS DECIMAL(28,2)) AS irev_desktop,
       CAST(COALESCE(d.irev_mobile, 0) AS DECIMAL(28,2)) AS irev_mobile
FROM k
LEFT JOIN s ON s.dt IS NOT DISTINCT FROM k.dt AND s.program_id IS NOT DISTINCT FROM k.program_id AND s.publisher_id IS NOT DISTINCT FROM k.publisher_id
LEFT JOIN c ON c.dt IS NOT DISTINCT FROM k.dt AND c.program_id IS NOT DISTINCT FROM k.program_id AND c.publisher_id IS NOT DISTINCT FROM k.publisher_id
LEFT JOIN d ON d.dt IS NOT DISTINCT FROM k.dt AND d.program_id IS NOT DISTINCT FROM k.program_id AND d.publisher_id IS NOT DISTINCT FROM k.publisher_id
),
u AS MATERIALIZED (
    SELECT dt, program_id, COALESCE(igmb_desktop, 0) + COALESCE(igmb_mobile, 0) AS stored_igmb, spend AS stored_spend,
           clicks AS stored_clicks, NULL AS fresh_igmb, NULL AS fresh_spend, NULL AS fresh_clicks
    FROM publisher_perf
    UNION ALL
    SELECT dt, program_id, NULL, NULL, NULL, igmb_desktop + igmb_mobile, spend, clicks FROM fresh
)
SELECT u.program_id, c.month_id,
       CAST(COALESCE(SUM(stored_igmb), 0) AS DECIMAL(28,2)) AS stored_igmb,
       CAST(COALESCE(SUM(fresh_igmb), 0) AS DECIMAL(28,2)) AS fresh_igmb,
       CAST(COALESCE(SUM(fresh_igmb), 0) - COALESCE(SUM(stored_igmb), 0) AS DECIMAL(28,2)) AS igmb_diff,
       CAST(COALESCE(SUM(stored_spend), 0) AS DECIMAL(28,2)) AS stored_spend,
       CAST(COALESCE(SUM(fresh_spend), 0) AS DECIMAL(28,2)) AS fresh_spend,
       CAST(COALESCE(SUM(stored_clicks), 0) AS BIGINT) AS stored_clicks,
       CAST(COALESCE(SUM(fresh_clicks), 0) AS BIGINT) AS fresh_clicks
FROM u LEFT JOIN retail_calendar c ON c.cal_dt = u.dt
GROUP BY u.program_id, c.month_id
