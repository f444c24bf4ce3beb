-- Clicks and spend merged by a full join on equal keys, so a null key part never matches.
WITH s AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, SUM(COALESCE(earnings_usd, 0)) AS spend
    FROM publisher_earnings WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
), c AS MATERIALIZED (
    SELECT dt, program_id, publisher_id, COUNT(click_id) AS clicks
    FROM click_fact WHERE reason_cd = 0 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26') GROUP BY dt, program_id, publisher_id
)
SELECT DISTINCT COALESCE(c.dt, s.dt) AS dt, COALESCE(c.program_id, s.program_id) AS program_id,
       COALESCE(c.publisher_id, s.publisher_id) AS publisher_id,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)) AS spend, CAST(COALESCE(c.clicks, 0) AS BIGINT) AS clicks
FROM c FULL JOIN s ON c.dt = s.dt AND c.program_id = s.program_id AND c.publisher_id = s.publisher_id
