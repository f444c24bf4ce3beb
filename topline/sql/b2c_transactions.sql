-- Affiliate window rows of business sellers, each as often as it occurs.
WITH r AS MATERIALIZED (SELECT * FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')), q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
), b AS MATERIALIZED (
    SELECT r.* FROM r JOIN seller_accounts a ON a.seller_id = r.seller_id
    WHERE (a.site_id IN (0, 100, 15)
           AND EXISTS (SELECT 1 FROM q WHERE q.seller_id = r.seller_id AND r.dt BETWEEN q.beg_dt AND q.end_dt))
       OR (a.site_id NOT IN (0, 100, 15) AND a.designation_id = 2)
)
SELECT dt, program_id, publisher_id, trans_id, item_id, seller_id, channel_id, device_type_id, igmb, irev, trans_ts, load_ts
FROM b
