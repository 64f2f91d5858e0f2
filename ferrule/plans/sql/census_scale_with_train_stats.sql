WITH
-- labelled training rows without missing features
rows AS (SELECT DISTINCT ON (row_id) * FROM census_rows),
labels AS (SELECT DISTINCT ON (row_id) row_id, label FROM census_labels),
attached AS (SELECT r.*, l.label FROM rows r JOIN labels l USING (row_id) WHERE r.split = 'train'),
fit AS (SELECT * FROM attached WHERE COLUMNS('^f[0-9]+$') IS NOT NULL)
, st AS (
    SELECT avg(f0) m0, stddev_pop(f0) s0, avg(f1) m1, stddev_pop(f1) s1, avg(f3) m3, stddev_pop(f3) s3,
           avg(f4) m4, stddev_pop(f4) s4, avg(f5) m5, stddev_pop(f5) s5
    FROM fit
)
SELECT row_id, split,
    CASE WHEN s0 = 0 THEN f0 * 0 ELSE (f0 - m0) / s0 END AS z0,
    CASE WHEN s1 = 0 THEN f1 * 0 ELSE (f1 - m1) / s1 END AS z1,
    CASE WHEN s3 = 0 THEN f3 * 0 ELSE (f3 - m3) / s3 END AS z3,
    CASE WHEN s4 = 0 THEN f4 * 0 ELSE (f4 - m4) / s4 END AS z4,
    CASE WHEN s5 = 0 THEN f5 * 0 ELSE (f5 - m5) / s5 END AS z5
FROM rows, st
