-- CPA and CPC pay per month, programme and publisher that has no affiliate sale or valid click of the same month.
WITH paid AS (
    SELECT DISTINCT ON (earning_id) *, year(dt) * 100 + month(dt) AS m FROM publisher_earnings WHERE earning_type IN ('CPA', 'CPC')
)
SELECT CAST(m AS INTEGER) AS month_id, program_id, publisher_id, earning_type, COUNT(*) AS earnings,
       CAST(COALESCE(SUM(earnings_usd), 0) AS DECIMAL(28,2)) AS spend
FROM paid p
WHERE CASE earning_type
    WHEN 'CPA' THEN NOT EXISTS (SELECT 1 FROM txn_fact t WHERE t.channel_id = 6 AND year(t.dt) * 100 + month(t.dt) = p.m
                                AND t.program_id = p.program_id AND t.publisher_id IS NOT DISTINCT FROM p.publisher_id)
    ELSE NOT EXISTS (SELECT 1 FROM click_fact c WHERE c.reason_cd = 0 AND year(c.dt) * 100 + month(c.dt) = p.m
                     AND c.program_id = p.program_id AND c.publisher_id IS NOT DISTINCT FROM p.publisher_id) END
GROUP BY ALL
