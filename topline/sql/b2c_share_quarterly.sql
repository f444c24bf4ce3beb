-- Business-seller share of each publisher's affiliate iGMB per quarter, every row counted once.
WITH q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
),
r AS MATERIALIZED (
    SELECT f.*, COALESCE(
        (a.site_id IN (0, 100, 15) AND EXISTS (SELECT 1 FROM q WHERE q.seller_id = f.seller_id AND f.dt BETWEEN q.beg_dt AND q.end_dt))
        OR (a.site_id NOT IN (0, 100, 15) AND a.designation_id = 2), FALSE) AS b2c
    FROM txn_fact f LEFT JOIN seller_accounts a ON a.seller_id = f.seller_id
    WHERE f.channel_id = 6
),
t AS MATERIALIZED (
    SELECT c.qtr_id, r.program_id, r.publisher_id,
           CAST(SUM(COALESCE(r.igmb, 0)) AS DECIMAL(28,2)) AS total_igmb,
           CAST(SUM(CASE WHEN r.b2c THEN COALESCE(r.igmb, 0) ELSE 0 END) AS DECIMAL(28,2)) AS b2c_igmb
    FROM r LEFT JOIN retail_calendar c ON c.cal_dt = r.dt
    GROUP BY c.qtr_id, r.program_id, r.publisher_id
)
SELECT *, CASE WHEN total_igmb <> 0 THEN CAST(b2c_igmb AS DOUBLE) / CAST(total_igmb AS DOUBLE) END AS b2c_share FROM t
