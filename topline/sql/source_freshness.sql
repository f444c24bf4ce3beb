-- Latest date within ten days of 2018-02-26 per raw fact; stale when missing or older than two days.
WITH latest AS MATERIALIZED (
    SELECT 'txn_fact' AS source, MAX(dt) AS latest_dt FROM txn_fact WHERE dt >= DATE '2018-02-16'
    UNION ALL
    SELECT 'publisher_earnings', MAX(dt) FROM publisher_earnings WHERE dt >= DATE '2018-02-16'
    UNION ALL
    SELECT 'click_fact', MAX(dt) FROM click_fact WHERE dt >= DATE '2018-02-16'
)
SELECT source, latest_dt,
       CAST(DATE '2018-02-26' - latest_dt AS INTEGER) AS lag_days,
       COALESCE(latest_dt < DATE '2018-02-24', TRUE) AS stale
FROM latest
