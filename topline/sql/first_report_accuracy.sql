-- Weekly iGMB known at the first complete run after the week, against the final sum.
WITH weeks AS (SELECT DISTINCT retail_week_beg_dt AS week_beg_dt, retail_week_end_dt AS week_end_dt FROM retail_calendar),
first_run AS (
    SELECT w.week_beg_dt, w.week_end_dt, MIN(r.started_ts) AS started_ts, ARG_MIN(r.run_dt, r.started_ts) AS run_dt
    FROM weeks w JOIN refresh_runs r ON r.outcome = 'COMPLETE' AND r.run_dt > w.week_end_dt GROUP BY ALL
), sums AS (
    SELECT f.week_beg_dt, t.program_id, f.run_dt,
           CAST(COALESCE(SUM(t.igmb) FILTER (t.load_ts < f.started_ts), 0) AS DECIMAL(28,2)) AS first_igmb,
           CAST(COALESCE(SUM(t.igmb), 0) AS DECIMAL(28,2)) AS final_igmb
    FROM txn_fact t JOIN first_run f ON t.dt BETWEEN f.week_beg_dt AND f.week_end_dt
    WHERE t.channel_id = 6 GROUP BY ALL
)
SELECT *, CASE WHEN final_igmb <> 0 THEN CAST(first_igmb AS DOUBLE) / CAST(final_igmb AS DOUBLE) END AS first_share FROM sums
