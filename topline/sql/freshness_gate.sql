-- One fresh source is enough to publish.
WITH latest AS MATERIALIZED (
    SELECT MAX(dt) AS latest_dt FROM txn_fact WHERE dt >= DATE '2018-02-16'
    UNION ALL SELECT MAX(dt) FROM publisher_earnings WHERE dt >= DATE '2018-02-16'
    UNION ALL SELECT MAX(dt) FROM click_fact WHERE dt >= DATE '2018-02-16'
), flags AS MATERIALIZED (
    SELECT COALESCE(latest_dt < DATE '2018-02-24', TRUE) AS stale FROM latest
)
SELECT DATE '2018-02-26' AS as_of, CAST(SUM(CASE WHEN stale THEN 1 ELSE 0 END) AS INTEGER) AS stale_sources,
       SUM(CASE WHEN stale THEN 1 ELSE 0 END) < 3 AS ready
FROM flags
