-- Daily publisher rows of the three windows summed per publisher and window.
WITH s AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(COALESCE(earnings_usd, 0)) AS spend
    FROM publisher_earnings WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), c AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, COUNT(click_id) AS clicks
    FROM click_fact WHERE reason_cd = 0 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), d AS MATERIALIZED (
    SELECT dt, program_id, publisher_id,
           COUNT(DISTINCT CASE WHEN NOT COALESCE(device_type_id IN (2, 3), FALSE) THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END)
         + COUNT(DISTINCT CASE WHEN COALESCE(device_type_id IN (2, 3), FALSE) THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END) AS trans,
           SUM(igmb) AS igmb
    FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), u AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, spend, 0 AS clicks, 0 AS trans, 0 AS igmb FROM s
    UNION ALL SELECT dt, program_id, publisher_id, 0, clicks, 0, 0 FROM c
    UNION ALL SELECT dt, program_id, publisher_id, 0, 0, trans, COALESCE(igmb, 0) FROM d
)
SELECT program_id, publisher_id,
       CASE WHEN dt >= DATE '2018-01-17' THEN 'recent' WHEN dt >= DATE '2017-11-18' THEN 'quarter_ago' ELSE 'year_ago' END AS period,
       CAST(SUM(igmb) AS DECIMAL(28,2)) AS igmb, CAST(SUM(spend) AS DECIMAL(28,2)) AS spend,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(trans) AS BIGINT) AS trans
FROM u GROUP BY 1, 2, 3
