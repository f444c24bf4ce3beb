-- Latest performance date on or after 2018-02-16.
SELECT MAX(dt) AS data_dt FROM publisher_perf WHERE dt >= DATE '2018-02-16'
