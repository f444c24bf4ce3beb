-- Mobile shares of iGMB and lines per programme and retail week.
WITH t AS MATERIALIZED (
    SELECT c.retail_week_beg_dt AS week_beg_dt, p.program_id,
           CAST(SUM(p.igmb_mobile) AS DECIMAL(28,2)) AS igmb_mobile,
           CAST(SUM(p.igmb_desktop + p.igmb_mobile) AS DECIMAL(28,2)) AS igmb_total,
           CAST(SUM(p.trans_mobile) AS BIGINT) AS trans_mobile,
           CAST(SUM(p.trans_desktop + p.trans_mobile) AS BIGINT) AS trans_total
    FROM publisher_perf p LEFT JOIN retail_calendar c ON c.cal_dt = p.dt
    GROUP BY c.retail_week_beg_dt, p.program_id
)
SELECT *, CASE WHEN igmb_total <> 0 THEN CAST(igmb_mobile AS DOUBLE) / CAST(igmb_total AS DOUBLE) END AS mobile_igmb_share,
       CASE WHEN trans_total <> 0 THEN CAST(trans_mobile AS DOUBLE) / trans_total END AS mobile_trans_share
FROM t
