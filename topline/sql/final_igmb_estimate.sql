-- First reported iGMB times the growth that settled weeks had shown when the report began.
WITH weeks AS (SELECT DISTINCT retail_week_beg_dt AS week_beg_dt, retail_week_end_dt AS week_end_dt FROM retail_calendar),
first_run AS (
    SELECT w.week_beg_dt, w.week_end_dt, MIN(r.started_ts) AS started_ts, ARG_MIN(r.run_dt, r.started_ts) AS run_dt
    FROM weeks w JOIN refresh_runs r ON r.outcome = 'COMPLETE' AND r.run_dt > w.week_end_dt GROUP BY ALL
), sums AS (
    SELECT f.week_beg_dt, t.program_id, f.run_dt, f.started_ts,
           CAST(COALESCE(SUM(t.igmb) FILTER (t.load_ts < f.started_ts), 0) AS DECIMAL(28,2)) AS first_igmb,
           CAST(COALESCE(SUM(t.igmb), 0) AS DECIMAL(28,2)) AS final_igmb
    FROM txn_fact t JOIN first_run f ON t.dt BETWEEN f.week_beg_dt AND f.week_end_dt
    WHERE t.channel_id = 6 GROUP BY ALL
),
base AS (
    SELECT r.program_id, r.run_dt, r.started_ts, SUM(b.first_igmb) AS first_igmb,
           SUM((SELECT COALESCE(SUM(t.igmb), 0) FROM txn_fact t WHERE t.channel_id = 6 AND t.program_id IS NOT DISTINCT FROM b.program_id
                AND t.dt BETWEEN b.week_beg_dt AND b.week_beg_dt + 6 AND t.load_ts < r.started_ts)) AS arrived
    FROM (SELECT DISTINCT program_id, run_dt, started_ts FROM sums) r
    JOIN sums b ON b.program_id IS NOT DISTINCT FROM r.program_id AND b.week_beg_dt + 6 + 120 < r.run_dt GROUP BY ALL
)
SELECT s.week_beg_dt, s.program_id, s.run_dt, s.first_igmb,
       CASE WHEN b.first_igmb <> 0 THEN CAST(b.arrived AS DOUBLE) / CAST(b.first_igmb AS DOUBLE) END AS growth,
       CAST(s.first_igmb AS DOUBLE) * growth AS expected_igmb, s.final_igmb
FROM sums s LEFT JOIN base b ON b.program_id IS NOT DISTINCT FROM s.program_id AND b.run_dt = s.run_dt AND b.started_ts = s.started_ts
