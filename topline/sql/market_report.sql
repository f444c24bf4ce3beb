-- Programme rankings summed per market, re-ranked, first 125 kept.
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
    SELECT program_id, publisher_id, company_name, bm, sub_bm, MAX(dt) AS end_dt,
           CAST(SUM(COALESCE(igmb_desktop, 0)) + SUM(COALESCE(igmb_mobile, 0)) AS DECIMAL(38,2)) AS igmb
    FROM j WHERE dt BETWEEN (SELECT qtr_beg_dt FROM pq) AND (SELECT qtr_end_dt FROM pq)
    GROUP BY program_id, publisher_id, company_name, bm, sub_bm
),
rk AS MATERIALIZED (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY program_id ORDER BY igmb DESC, publisher_id ASC NULLS FIRST, company_name ASC NULLS FIRST, bm ASC NULLS FIRST, sub_bm ASC NULLS FIRST) AS INTEGER) AS rk FROM t
),
mp AS MATERIALIZED (SELECT DISTINCT market, program_id FROM market_programs),
ms AS MATERIALIZED (
    SELECT mp.market, rk.publisher_id, rk.company_name, rk.bm, rk.sub_bm, MAX(rk.end_dt) AS end_dt,
           CAST(SUM(rk.igmb) AS DECIMAL(38,2)) AS igmb
    FROM rk JOIN mp ON mp.program_id = rk.program_id
    GROUP BY mp.market, rk.publisher_id, rk.company_name, rk.bm, rk.sub_bm
),
mr AS MATERIALIZED (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY market ORDER BY igmb DESC, publisher_id ASC NULLS FIRST, company_name ASC NULLS FIRST, bm ASC NULLS FIRST, sub_bm ASC NULLS FIRST) AS INTEGER) AS rk FROM ms
)
SELECT market, publisher_id, company_name, bm, sub_bm, end_dt, igmb, rk FROM mr WHERE rk <= 125
