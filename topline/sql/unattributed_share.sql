-- Monthly affiliate iGMB credited to publisher -999 or to no publisher, against the total.
WITH t AS MATERIALIZED (
    SELECT f.program_id, c.month_id,
           CAST(SUM(COALESCE(f.igmb, 0)) AS DECIMAL(28,2)) AS igmb_total,
           CAST(SUM(CASE WHEN f.publisher_id IS NULL OR f.publisher_id = -999 THEN COALESCE(f.igmb, 0) ELSE 0 END) AS DECIMAL(28,2)) AS igmb_unattributed
    FROM txn_fact f LEFT JOIN retail_calendar c ON c.cal_dt = f.dt
    WHERE f.channel_id = 6
    GROUP BY f.program_id, c.month_id
)
SELECT *, CASE WHEN igmb_total <> 0 THEN CAST(igmb_unattributed AS DOUBLE) / CAST(igmb_total AS DOUBLE) END AS share FROM t
