-- Activity span and distinct counts per credited publisher in the affiliate channel.
SELECT publisher_id, MIN(dt) AS first_dt, MAX(dt) AS last_dt,
       CAST(COUNT(DISTINCT dt) AS BIGINT) AS active_days, CAST(COUNT(DISTINCT program_id) AS BIGINT) AS programs,
       CAST(COUNT(DISTINCT CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR)) AS BIGINT) AS lines
FROM txn_fact WHERE channel_id = 6 AND publisher_id IS NOT NULL AND publisher_id <> -999
GROUP BY publisher_id
