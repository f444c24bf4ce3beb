-- Transaction lines on more than one row: copies, distinct versions and the iGMB the copies add.
WITH v AS MATERIALIZED (
    SELECT trans_id, item_id, igmb, COUNT(*) AS n FROM txn_fact
    GROUP BY dt, program_id, publisher_id, trans_id, item_id, seller_id, channel_id, device_type_id, igmb, irev, trans_ts, load_ts
)
SELECT trans_id, item_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(SUM(COALESCE(igmb, 0) * (n - 1)) AS DECIMAL(28,2)) AS igmb_extra
FROM v GROUP BY trans_id, item_id HAVING SUM(n) > 1
