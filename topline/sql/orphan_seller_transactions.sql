-- Affiliate rows whose seller is null, absent from the seller table, or without a site.
WITH t AS MATERIALIZED (
    SELECT CASE WHEN f.seller_id IS NULL THEN 'null_seller'
                WHEN NOT EXISTS (SELECT 1 FROM seller_accounts a WHERE a.seller_id = f.seller_id) THEN 'unknown_seller'
                WHEN EXISTS (SELECT 1 FROM seller_accounts a WHERE a.seller_id = f.seller_id AND a.site_id IS NULL) THEN 'null_site'
           END AS reason, f.igmb
    FROM txn_fact f WHERE f.channel_id = 6
)
SELECT reason, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(igmb) AS DECIMAL(28,2)) AS igmb
FROM t WHERE reason IS NOT NULL GROUP BY reason
