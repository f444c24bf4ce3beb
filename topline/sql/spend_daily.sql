-- Spend per key inside the windows, null amounts as zero.
SELECT dt, program_id, publisher_id, CAST(SUM(COALESCE(earnings_usd, 0)) AS DECIMAL(28,2)) AS spend
FROM publisher_earnings
WHERE (dt BETWEEN DATE '2018-01-17' AND DATE '2018-02-26' OR dt BETWEEN DATE '2017-11-18' AND DATE '2017-11-28' OR dt BETWEEN DATE '2017-02-16' AND DATE '2017-02-26')
GROUP BY dt, program_id, publisher_id
