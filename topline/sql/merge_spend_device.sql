-- Spend and device split merged by a full join on equal keys, with real iREV.
WITH s AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(COALESCE(earnings_usd, 0)) AS spend
    FROM publisher_earnings WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), r AS MATERIALIZED (
    SELECT *, COALESCE(device_type_id IN (2, 3), FALSE) AS mob
    FROM txn_fact WHERE channel_id = 6 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')
), d AS MATERIALIZED (
    SELECT dt, program_id, publisher_id,
           COUNT(DISTINCT CASE WHEN NOT mob THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END) AS trans_desktop,
           COUNT(DISTINCT CASE WHEN mob THEN CAST(trans_id AS VARCHAR) || '/' || CAST(item_id AS VARCHAR) END) AS trans_mobile,
           SUM(CASE WHEN mob THEN 0 ELSE igmb END) AS igmb_desktop, SUM(CASE WHEN mob THEN igmb ELSE 0 END) AS igmb_mobile,
           SUM(CASE WHEN mob THEN 0 ELSE irev END) AS irev_desktop, SUM(CASE WHEN mob THEN irev ELSE 0 END) AS irev_mobile
    FROM r GROUP BY dt, program_id, publisher_id
)
SELECT DISTINCT COALESCE(s.dt, d.dt) AS dt, COALESCE(s.program_id, d.program_id) AS program_id,
       COALESCE(s.publisher_id, d.publisher_id) AS publisher_id,
       CAST(COALESCE(d.trans_desktop, 0) AS BIGINT) AS trans_desktop,
       CAST(COALESCE(d.trans_mobile, 0) AS BIGINT) AS trans_mobile,
       CAST(COALESCE(d.igmb_desktop, 0) AS DECIMAL(28,2)) AS igmb_desktop,
       CAST(COALESCE(d.igmb_mobile, 0) AS DECIMAL(28,2)) AS igmb_mobile,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)) AS spend,
       CAST(COALESCE(d.irev_desktop, 0) AS DECIMAL(28,2)) AS irev_desktop,
       CAST(COALESCE(d.irev_mobile, 0) AS DECIMAL(28,2)) AS irev_mobile
FROM s FULL JOIN d ON s.dt = d.dt AND s.program_id = d.program_id AND s.publisher_id = d.publisher_id
