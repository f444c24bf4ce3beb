-- Valid clicks with an id per key inside the windows.
SELECT dt, program_id, publisher_id, CAST(COUNT(click_id) AS BIGINT) AS clicks
FROM click_fact
WHERE reason_cd = 0 AND (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')
GROUP BY dt, program_id, publisher_id
