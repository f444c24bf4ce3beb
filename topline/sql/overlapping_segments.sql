-- Sellers with two qualifying rows sharing a day: the earliest shared day over all pairs of rows.
WITH q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
),
n AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER () AS rid FROM q),
pairs AS MATERIALIZED (
    SELECT x.seller_id, GREATEST(x.beg_dt, y.beg_dt) AS first_shared
    FROM n x JOIN n y ON x.seller_id = y.seller_id AND x.rid < y.rid
    WHERE GREATEST(x.beg_dt, y.beg_dt) <= LEAST(x.end_dt, y.end_dt)
)
SELECT p.seller_id, CAST((SELECT COUNT(*) FROM q WHERE q.seller_id = p.seller_id) AS BIGINT) AS qualifying_rows,
       MIN(p.first_shared) AS first_overlap_dt
FROM pairs p GROUP BY p.seller_id
