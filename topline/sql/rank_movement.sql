-- Previous-quarter ranking beside the ranking of the quarter before it.
WITH dd AS MATERIALIZED (SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16'),
pid AS MATERIALIZED (SELECT (SELECT c.qtr_id - 1 FROM retail_calendar c WHERE c.cal_dt = (SELECT data_dt FROM dd)) AS qtr_id),
pq AS MATERIALIZED (
    SELECT CAST(pid.qtr_id AS INTEGER) AS qtr_id,
           (SELECT MIN(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_beg_dt,
           (SELECT MAX(cal_dt) FROM retail_calendar c WHERE c.qtr_id = pid.qtr_id) AS qtr_end_dt
    FROM pid
),
j AS MATERIALIZED (SELECT p.*, a.company_name, COALESCE(m.bm, 'Unknown') AS bm, COALESCE(m.sub_bm, 'Unknown') AS sub_bm
    FROM publisher_perf p
    LEFT JOIN publisher_accounts a ON p.publisher_id = a.publisher_id
    LEFT JOIN publisher_models m ON p.publisher_id = m.publisher_id
    WHERE p.publisher_id <> -999),
t AS MATERIALIZED (
    SELECT c.qtr_id, j.program_id, j.publisher_id, j.company_name, j.bm, j.sub_bm, MAX(j.dt) AS end_dt,
           CAST(SUM(COALESCE(j.igmb_desktop, 0)) + SUM(COALESCE(j.igmb_mobile, 0)) AS DECIMAL(38,2)) AS igmb
    FROM j JOIN retail_calendar c ON c.cal_dt = j.dt
    WHERE c.qtr_id IN ((SELECT qtr_id FROM pq), (SELECT qtr_id - 1 FROM pq))
    GROUP BY c.qtr_id, j.program_id, j.publisher_id, j.company_name, j.bm, j.sub_bm
),
r AS MATERIALIZED (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY qtr_id, program_id ORDER BY igmb DESC, publisher_id ASC NULLS FIRST, company_name ASC NULLS FIRST, bm ASC NULLS FIRST, sub_bm ASC NULLS FIRST) AS INTEGER) AS rk FROM t
)
SELECT cur.program_id, cur.publisher_id, cur.company_name, cur.bm, cur.sub_bm, cur.igmb, cur.rk,
       pri.igmb AS prior_igmb, pri.rk AS prior_rk, CAST(pri.rk - cur.rk AS INTEGER) AS rk_change
FROM r cur
LEFT JOIN r pri ON pri.qtr_id = cur.qtr_id - 1 AND pri.program_id = cur.program_id
     AND pri.publisher_id IS NOT DISTINCT FROM cur.publisher_id AND pri.company_name IS NOT DISTINCT FROM cur.company_name
     AND pri.bm IS NOT DISTINCT FROM cur.bm AND pri.sub_bm IS NOT DISTINCT FROM cur.sub_bm
WHERE cur.qtr_id = (SELECT qtr_id FROM pq)
