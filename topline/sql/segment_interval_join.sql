-- Affiliate window rows left-joined to the qualifying segment rows of their seller valid on their date.
WITH r AS MATERIALIZED (SELECT * FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')), q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
)
SELECT r.dt, r.program_id, r.publisher_id, r.trans_id, r.item_id, r.seller_id, r.channel_id, r.device_type_id,
       r.igmb, r.irev, r.trans_ts, r.load_ts, q.beg_dt, q.end_dt, q.group_cd, q.segment_cd
FROM r LEFT JOIN q ON r.seller_id = q.seller_id AND r.dt BETWEEN q.beg_dt AND q.end_dt
