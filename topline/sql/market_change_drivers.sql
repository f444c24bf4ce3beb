-- Publishers of neighbouring retail weeks side by side, grouped by how their iGMB moved.
WITH mp AS (SELECT DISTINCT market, program_id FROM market_programs),
w AS MATERIALIZED (
    SELECT mp.market, c.retail_week_beg_dt AS week_beg_dt, COALESCE(p.publisher_id, -999) AS publisher_id,
           COALESCE(SUM(p.igmb_desktop + p.igmb_mobile), 0) AS igmb
    FROM publisher_perf p JOIN mp USING (program_id) JOIN retail_calendar c ON c.cal_dt = p.dt GROUP BY ALL
),
weeks AS (SELECT DISTINCT market, week_beg_dt FROM w),
moved AS (
    SELECT k.market, k.week_beg_dt, k.publisher_id, b.igmb AS was, a.igmb AS now,
           CASE WHEN k.publisher_id = -999 THEN 'unattributed' WHEN b.igmb IS NULL THEN 'started' WHEN a.igmb IS NULL THEN 'stopped'
                WHEN a.igmb > b.igmb THEN 'grown' WHEN a.igmb < b.igmb THEN 'shrunk' ELSE 'steady' END AS driver
    FROM (SELECT market, week_beg_dt, publisher_id FROM w UNION SELECT market, CAST(week_beg_dt + 7 AS DATE), publisher_id FROM w) k
    JOIN weeks x ON x.market = k.market AND x.week_beg_dt = k.week_beg_dt
    JOIN weeks y ON y.market = k.market AND y.week_beg_dt = k.week_beg_dt - 7
    LEFT JOIN w a ON a.market = k.market AND a.week_beg_dt = k.week_beg_dt AND a.publisher_id = k.publisher_id
    LEFT JOIN w b ON b.market = k.market AND b.week_beg_dt = k.week_beg_dt - 7 AND b.publisher_id = k.publisher_id
),
ordered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY market, week_beg_dt, driver ORDER BY ABS(COALESCE(now, 0) - COALESCE(was, 0)) DESC, publisher_id) AS n FROM moved)
SELECT market, week_beg_dt, driver, COUNT(*) FILTER (publisher_id <> -999) AS publishers,
       CAST(COALESCE(SUM(was), 0) AS DECIMAL(28,2)) AS igmb_before, CAST(COALESCE(SUM(now), 0) AS DECIMAL(28,2)) AS igmb_after,
       CAST(MAX(publisher_id) FILTER (n = 1 AND publisher_id <> -999) AS BIGINT) AS top_publisher_id
FROM ordered GROUP BY market, week_beg_dt, driver
