-- Each seller active in the affiliate channel on a window date, with the branch that makes it B2C.
WITH r AS MATERIALIZED (SELECT * FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')), q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
),
sd AS MATERIALIZED (SELECT DISTINCT seller_id, dt FROM r WHERE seller_id IS NOT NULL),
f AS MATERIALIZED (
    SELECT sd.seller_id, sd.dt, a.site_id, a.designation_id,
           EXISTS (SELECT 1 FROM q WHERE q.seller_id = sd.seller_id AND sd.dt BETWEEN q.beg_dt AND q.end_dt) AS has_seg
    FROM sd LEFT JOIN seller_accounts a ON a.seller_id = sd.seller_id
)
SELECT seller_id, dt,
       COALESCE((site_id IN (0, 100, 15) AND has_seg) OR (site_id NOT IN (0, 100, 15) AND designation_id = 2), FALSE) AS is_b2c,
       CASE WHEN site_id IN (0, 100, 15) AND has_seg THEN 'segment'
            WHEN site_id NOT IN (0, 100, 15) AND designation_id = 2 THEN 'designation'
            WHEN site_id IS NOT NULL THEN 'private' ELSE 'unknown' END AS reason
FROM f
