-- Stored daily rows counted toward every market listing their programme, per retail week.
WITH mp AS MATERIALIZED (SELECT DISTINCT market, program_id FROM market_programs)
SELECT mp.market, c.retail_week_beg_dt AS week_beg_dt,
       CAST(SUM(p.igmb_desktop + p.igmb_mobile) AS DECIMAL(28,2)) AS igmb,
       CAST(SUM(p.spend) AS DECIMAL(28,2)) AS spend, CAST(SUM(p.clicks) AS BIGINT) AS clicks,
       CAST(SUM(p.trans_desktop + p.trans_mobile) AS BIGINT) AS trans,
       CAST(COUNT(DISTINCT CASE WHEN p.publisher_id <> -999 THEN p.publisher_id END) AS BIGINT) AS publishers
FROM publisher_perf p JOIN mp ON mp.program_id = p.program_id
LEFT JOIN retail_calendar c ON c.cal_dt = p.dt
GROUP BY mp.market, c.retail_week_beg_dt
