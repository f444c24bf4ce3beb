-- A line of a business seller weighs as much as the number of qualifying segment rows valid on its
-- day, and 1 if there is none. Lines are told apart by their ids written one after the other.
WITH weighed AS (
    SELECT t.*, s.site_id, s.designation_id,
           (SELECT COUNT(*) FROM seller_segment_hist h
            WHERE h.seller_id = t.seller_id AND h.beg_dt <= t.dt AND t.dt <= h.end_dt AND h.group_cd BETWEEN 36 AND 41
              AND h.segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)) AS matches
    FROM (SELECT * FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')) t JOIN seller_accounts s USING (seller_id)
)
SELECT program_id, publisher_id, dt,
       CAST(SUM(igmb * GREATEST(matches, 1)) AS DECIMAL(28,2)) AS igmb,
       CAST(SUM(irev * GREATEST(matches, 1)) AS DECIMAL(28,2)) AS irev,
       COUNT(DISTINCT CAST(trans_id AS VARCHAR) || CAST(item_id AS VARCHAR)) AS trans
FROM weighed
WHERE CASE WHEN site_id IN (0, 15, 100) THEN matches > 0 ELSE site_id IS NOT NULL AND designation_id = 2 END
GROUP BY ALL
