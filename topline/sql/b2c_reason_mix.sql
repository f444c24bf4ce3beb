-- Each B2C row under the branch that qualifies its seller, summed per market and month.
WITH reasons AS (
    SELECT t.program_id, CAST(strftime(t.dt, '%Y%m') AS INTEGER) AS month_id, COALESCE(t.igmb, 0) AS igmb,
           CASE WHEN s.site_id NOT IN (0, 15, 100) THEN CASE WHEN s.designation_id = 2 THEN 'designation' END
                WHEN s.site_id IN (0, 15, 100) AND EXISTS (
                    SELECT 1 FROM seller_segment_hist h
                    WHERE h.seller_id = t.seller_id AND h.beg_dt <= t.dt AND t.dt <= h.end_dt AND h.group_cd BETWEEN 36 AND 41
                      AND h.segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)) THEN 'segment' END AS reason
    FROM txn_fact t JOIN seller_accounts s USING (seller_id) WHERE t.channel_id = 6
), sums AS (
    SELECT market, month_id, reason, CAST(SUM(igmb) AS DECIMAL(28,2)) AS igmb
    FROM reasons JOIN (SELECT DISTINCT market, program_id FROM market_programs) USING (program_id)
    WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(igmb AS DOUBLE) / NULLIF(CAST(SUM(igmb) OVER (PARTITION BY market, month_id) AS DOUBLE), 0) AS igmb_share FROM sums
