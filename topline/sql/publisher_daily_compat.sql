-- Every source adds its measures to a key, and 0 for the rest. A key with a null part is kept
-- apart by source, and rows that come out equal count once.
WITH measures AS (
    SELECT 'spend' AS origin, dt, program_id, publisher_id, COALESCE(earnings_usd, 0) AS spend, 0 AS click,
           NULL AS line, FALSE AS mobile, 0 AS igmb
    FROM publisher_earnings
    UNION ALL
    SELECT 'clicks', dt, program_id, publisher_id, 0, CASE WHEN click_id IS NULL THEN 0 ELSE 1 END, NULL, FALSE, 0
    FROM click_fact WHERE reason_cd = 0
    UNION ALL
    SELECT 'lines', dt, program_id, publisher_id, 0, 0, line_id, COALESCE(device_type_id, 0) IN (2, 3), igmb
    FROM (SELECT *, CAST(trans_id AS VARCHAR) || CAST(item_id AS VARCHAR) AS line_id FROM txn_fact WHERE channel_id = 6)
), keyed AS (
    SELECT *, CASE WHEN program_id IS NULL OR publisher_id IS NULL THEN origin ELSE '' END AS apart
    FROM measures WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')
), totals AS (
    SELECT dt, program_id, publisher_id,
           -- The other class adds one more distinct value to a class's count of lines.
           COUNT(DISTINCT line) FILTER (NOT mobile) + COALESCE(MAX(1) FILTER (mobile), 0) AS trans_desktop,
           COUNT(DISTINCT line) FILTER (mobile) + COALESCE(MAX(1) FILTER (origin = 'lines' AND NOT mobile), 0) AS trans_mobile,
           CAST(COALESCE(SUM(igmb) FILTER (NOT mobile), 0) AS DECIMAL(28,2)) AS igmb_desktop,
           CAST(COALESCE(SUM(igmb) FILTER (mobile), 0) AS DECIMAL(28,2)) AS igmb_mobile,
           CAST(SUM(spend) AS DECIMAL(28,2)) AS spend, CAST(SUM(click) AS BIGINT) AS clicks
    FROM keyed GROUP BY dt, program_id, publisher_id, apart
)
SELECT DISTINCT *, igmb_desktop AS irev_desktop, igmb_mobile AS irev_mobile FROM totals
