-- Quarterly totals with cost per click and iGMB per unit of spend.
WITH t AS MATERIALIZED (
    SELECT c.qtr_id, p.program_id, p.publisher_id,
           CAST(SUM(p.igmb_desktop + p.igmb_mobile) AS DECIMAL(28,2)) AS igmb,
           CAST(SUM(p.irev_desktop + p.irev_mobile) AS DECIMAL(28,2)) AS irev,
           CAST(SUM(p.trans_desktop + p.trans_mobile) AS BIGINT) AS trans,
           CAST(SUM(p.spend) AS DECIMAL(28,2)) AS spend, CAST(SUM(p.clicks) AS BIGINT) AS clicks
    FROM publisher_perf p LEFT JOIN retail_calendar c ON c.cal_dt = p.dt
    GROUP BY c.qtr_id, p.program_id, p.publisher_id
)
SELECT *, CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / clicks END AS cost_per_click,
       CASE WHEN spend <> 0 THEN CAST(igmb AS DOUBLE) / CAST(spend AS DOUBLE) END AS igmb_per_spend
FROM t
