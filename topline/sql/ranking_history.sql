-- The ranking of every quarter holding performance dates.
WITH j AS MATERIALIZED (SELECT p.*, a.company_name, COALESCE(m.bm, 'Unknown') AS bm, COALESCE(m.sub_bm, 'Unknown') AS sub_bm
    FROM publisher_perf p
    LEFT JOIN publisher_accounts a ON p.publisher_id = a.publisher_id
    LEFT JOIN publisher_models m ON p.publisher_id = m.publisher_id
    WHERE p.publisher_id <> -999),
t AS MATERIALIZED (
    SELECT c.qtr_id, j.program_id, j.publisher_id, j.company_name, j.bm, j.sub_bm, MAX(j.dt) AS end_dt,
           CAST(SUM(COALESCE(j.igmb_desktop, 0)) + SUM(COALESCE(j.igmb_mobile, 0)) AS DECIMAL(38,2)) AS igmb
    FROM j JOIN retail_calendar c ON c.cal_dt = j.dt
    GROUP BY c.qtr_id, j.program_id, j.publisher_id, j.company_name, j.bm, j.sub_bm
)
SELECT qtr_id, program_id, publisher_id, company_name, bm, sub_bm, end_dt, igmb,
       CAST(ROW_NUMBER() OVER (PARTITION BY qtr_id, program_id ORDER BY igmb DESC, publisher_id ASC NULLS FIRST, company_name ASC NULLS FIRST, bm ASC NULLS FIRST, sub_bm ASC NULLS FIRST) AS INTEGER) AS rk
FROM t
