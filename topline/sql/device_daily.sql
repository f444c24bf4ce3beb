-- Distinct lines and class sums per key; the other class adds zero to a sum.
WITH r AS MATERIALIZED (
    SELECT *, COALESCE(device_type_id IN (2, 3), FALSE) AS mob,
           CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) AS line
    FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')
)
SELECT dt, program_id, publisher_id,
       CAST(COUNT(DISTINCT CASE WHEN NOT mob THEN line END) AS BIGINT) AS trans_desktop,
       CAST(COUNT(DISTINCT CASE WHEN mob THEN line END) AS BIGINT) AS trans_mobile,
       CAST(SUM(CASE WHEN mob THEN 0 ELSE igmb END) AS DECIMAL(28,2)) AS igmb_desktop,
       CAST(SUM(CASE WHEN mob THEN igmb ELSE 0 END) AS DECIMAL(28,2)) AS igmb_mobile,
       CAST(SUM(CASE WHEN mob THEN 0 ELSE irev END) AS DECIMAL(28,2)) AS irev_desktop,
       CAST(SUM(CASE WHEN mob THEN irev ELSE 0 END) AS DECIMAL(28,2)) AS irev_mobile
FROM r GROUP BY dt, program_id, publisher_id
