-- Cohorts of publishers by market and month of first sale, with a row for each month up to the latest one.
WITH sales AS (
    SELECT m.market, t.publisher_id, date_trunc('month', t.dt) AS month, SUM(t.igmb) AS igmb
    FROM txn_fact t JOIN (SELECT DISTINCT market, program_id FROM market_programs) m USING (program_id)
    WHERE t.channel_id = 6 AND t.publisher_id <> -999 GROUP BY ALL
), cohorts AS (SELECT market, publisher_id, MIN(month) AS cohort FROM sales GROUP BY ALL),
sizes AS (SELECT market, cohort, COUNT(*) AS publishers FROM cohorts GROUP BY ALL),
months AS (SELECT DISTINCT date_trunc('month', cal_dt) AS month FROM retail_calendar WHERE cal_dt <= (SELECT MAX(month) FROM sales))
SELECT z.market, CAST(year(z.cohort) * 100 + month(z.cohort) AS INTEGER) AS cohort_month_id,
       CAST(date_diff('month', z.cohort, m.month) AS INTEGER) AS months_since, z.publishers, COUNT(s.publisher_id) AS active,
       COUNT(s.publisher_id) / z.publishers AS active_share, CAST(COALESCE(SUM(s.igmb), 0) AS DECIMAL(28,2)) AS igmb
FROM sizes z JOIN months m ON m.month >= z.cohort JOIN cohorts c ON c.market = z.market AND c.cohort = z.cohort
LEFT JOIN sales s ON s.market = c.market AND s.publisher_id = c.publisher_id AND s.month = m.month
GROUP BY z.market, z.cohort, m.month, z.publishers
