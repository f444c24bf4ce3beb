-- Stored window rows (summed per key) against fresh daily rows, matched with null parts equal.
WITH s AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(COALESCE(earnings_usd, 0)) AS spend
    FROM publisher_earnings WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), c AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, COUNT(click_id) AS clicks
    FROM click_fact WHERE reason_cd = 0 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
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
),
k AS MATERIALIZED (
    SELECT dt, program_id, publisher_id FROM s UNION SELECT dt, program_id, publisher_id FROM c
    UNION SELECT dt, program_id, publisher_id FROM d
),
fresh AS MATERIALIZED (
    SELECT k.dt, k.program_id, k.publisher_id,
           COALESCE(d.trans_desktop, 0) AS trans_desktop, COALESCE(d.trans_mobile, 0) AS trans_mobile,
           COALESCE(d.igmb_desktop, 0) AS igmb_desktop, COALESCE(d.igmb_mobile, 0) AS igmb_mobile,
           COALESCE(s.spend, 0) AS spend, COALESCE(c.clicks, 0) AS clicks,
           COALESCE(d.irev_desktop, 0) AS irev_desktop, COALESCE(d.irev_mobile, 0) AS irev_mobile
    FROM k
    LEFT JOIN s ON s.dt IS NOT DISTINCT FROM k.dt AND s.program_id IS NOT DISTINCT FROM k.program_id AND s.publisher_id IS NOT DISTINCT FROM k.publisher_id
    LEFT JOIN c ON c.dt IS NOT DISTINCT FROM k.dt AND c.program_id IS NOT DISTINCT FROM k.program_id AND c.publisher_id IS NOT DISTINCT FROM k.publisher_id
    LEFT JOIN d ON d.dt IS NOT DISTINCT FROM k.dt AND d.program_id IS NOT DISTINCT FROM k.program_id AND d.publisher_id IS NOT DISTINCT FROM k.publisher_id
),
stored AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(trans_desktop) AS trans_desktop, SUM(trans_mobile) AS trans_mobile,
           SUM(igmb_desktop) AS igmb_desktop, SUM(igmb_mobile) AS igmb_mobile, SUM(spend) AS spend, SUM(clicks) AS clicks,
           SUM(irev_desktop) AS irev_desktop, SUM(irev_mobile) AS irev_mobile
    FROM publisher_perf WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
)
SELECT COALESCE(o.dt, n.dt) AS dt, COALESCE(o.program_id, n.program_id) AS program_id,
       COALESCE(o.publisher_id, n.publisher_id) AS publisher_id,
       CASE WHEN o.dt IS NULL THEN 'added' WHEN n.dt IS NULL THEN 'removed'
            WHEN o.trans_desktop IS DISTINCT FROM n.trans_desktop OR o.trans_mobile IS DISTINCT FROM n.trans_mobile
              OR o.igmb_desktop IS DISTINCT FROM n.igmb_desktop OR o.igmb_mobile IS DISTINCT FROM n.igmb_mobile
              OR o.spend IS DISTINCT FROM n.spend OR o.clicks IS DISTINCT FROM n.clicks
              OR o.irev_desktop IS DISTINCT FROM n.irev_desktop OR o.irev_mobile IS DISTINCT FROM n.irev_mobile THEN 'changed'
            ELSE 'same' END AS change_kind,
       CAST(o.igmb_desktop + o.igmb_mobile AS DECIMAL(28,2)) AS old_igmb,
       CAST(n.igmb_desktop + n.igmb_mobile AS DECIMAL(28,2)) AS new_igmb,
       CAST(o.spend AS DECIMAL(28,2)) AS old_spend, CAST(n.spend AS DECIMAL(28,2)) AS new_spend,
       CAST(o.clicks AS BIGINT) AS old_clicks, CAST(n.clicks AS BIGINT) AS new_clicks
FROM stored o FULL JOIN fresh n
  ON o.dt IS NOT DISTINCT FROM n.dt AND o.program_id IS NOT DISTINCT FROM n.program_id AND o.publisher_id IS NOT DISTINCT FROM n.publisher_id
