-- Quarterly rankings under the labels valid at each quarter's end, joined to the quarter before.
WITH totals AS (
    SELECT c.qtr_id, c.qtr_end_dt, p.program_id, p.publisher_id, a.company_name,
           SUM(COALESCE(p.igmb_desktop, 0) + COALESCE(p.igmb_mobile, 0)) AS igmb
    FROM publisher_perf p JOIN retail_calendar c ON c.cal_dt = p.dt LEFT JOIN publisher_accounts a USING (publisher_id)
    WHERE p.publisher_id <> -999 GROUP BY ALL
), labels AS (
    SELECT q.qtr_id, l.publisher_id, l.bm, l.sub_bm
    FROM publisher_model_log l JOIN (SELECT DISTINCT qtr_id, qtr_end_dt FROM retail_calendar) q ON l.updated_dt <= q.qtr_end_dt
    QUALIFY ROW_NUMBER() OVER (PARTITION BY q.qtr_id, l.publisher_id ORDER BY l.updated_dt DESC) = 1
), ranked AS (
    SELECT t.qtr_id, t.program_id, t.publisher_id, t.company_name, COALESCE(l.bm, 'Unknown') AS bm,
           COALESCE(l.sub_bm, 'Unknown') AS sub_bm, CAST(t.igmb AS DECIMAL(38,2)) AS igmb,
           CAST(ROW_NUMBER() OVER (PARTITION BY t.qtr_id, t.program_id
                ORDER BY t.igmb DESC, t.publisher_id, t.company_name NULLS FIRST) AS INTEGER) AS rk
    FROM totals t LEFT JOIN labels l ON l.qtr_id = t.qtr_id AND l.publisher_id = t.publisher_id
)
SELECT n.qtr_id, n.program_id, n.publisher_id, n.company_name, o.bm AS prior_bm, o.sub_bm AS prior_sub_bm, n.bm, n.sub_bm,
       o.igmb AS prior_igmb, n.igmb, o.rk AS prior_rk, n.rk
FROM ranked n JOIN ranked o ON o.qtr_id = n.qtr_id - 1 AND o.program_id = n.program_id AND o.publisher_id = n.publisher_id
     AND o.company_name IS NOT DISTINCT FROM n.company_name
WHERE (o.bm, o.sub_bm) <> (n.bm, n.sub_bm)
