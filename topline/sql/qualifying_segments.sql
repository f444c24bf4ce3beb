-- Segment rows with group 36-41 and a qualifying segment code.
WITH q AS MATERIALIZED (
    SELECT * FROM seller_segment_hist
    WHERE group_cd BETWEEN 36 AND 41 AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
) SELECT seller_id, beg_dt, end_dt, group_cd, segment_cd FROM q
