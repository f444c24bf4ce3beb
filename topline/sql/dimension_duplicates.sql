-- Publisher ids on more than one row of either dimension, and how many distinct rows they form.
WITH a AS MATERIALIZED (
    SELECT publisher_id, COUNT(*) AS n FROM publisher_accounts GROUP BY publisher_id, company_name, country_cd, status, created_ts
), m AS MATERIALIZED (
    SELECT publisher_id, COUNT(*) AS n FROM publisher_models GROUP BY publisher_id, bm, sub_bm, updated_dt
)
SELECT 'publisher_accounts' AS source_table, publisher_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS versions
FROM a GROUP BY publisher_id HAVING SUM(n) > 1
UNION ALL
SELECT 'publisher_models', publisher_id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM m GROUP BY publisher_id HAVING SUM(n) > 1
