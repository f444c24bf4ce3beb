-- Stored daily rows summed per retail week and publisher.
SELECT c.retail_week_beg_dt AS week_beg_dt, p.program_id, p.publisher_id,
       CAST(SUM(p.trans_desktop + p.trans_mobile) AS BIGINT) AS trans,
       CAST(SUM(p.igmb_desktop + p.igmb_mobile) AS DECIMAL(28,2)) AS igmb,
       CAST(SUM(p.irev_desktop + p.irev_mobile) AS DECIMAL(28,2)) AS irev,
       CAST(SUM(p.spend) AS DECIMAL(28,2)) AS spend, CAST(SUM(p.clicks) AS BIGINT) AS clicks
FROM publisher_perf p LEFT JOIN retail_calendar c ON c.cal_dt = p.dt
GROUP BY c.retail_week_beg_dt, p.program_id, p.publisher_id
