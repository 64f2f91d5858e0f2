WITH
-- labelled training rows without missing features
rows AS (SELECT DISTINCT ON (row_id) * FROM census_rows),
labels AS (SELECT DISTINCT ON (row_id) row_id, label FROM census_labels),
attached AS (SELECT r.*, l.label FROM rows r JOIN labels l USING (row_id) WHERE r.split = 'train'),
fit AS (SELECT * FROM attached WHERE COLUMNS('^f[0-9]+$') IS NOT NULL)
, long AS (
    SELECT row_id, label, CAST(substr(col, 2) AS INTEGER) AS i, x
    FROM fit UNPIVOT (x FOR col IN (COLUMNS('^f[0-9]+$')))
)
SELECT a.label, a.i, b.i AS j, covar_pop(a.x, b.x) AS cov
FROM long a JOIN long b ON a.row_id = b.row_id
GROUP BY a.label, a.i, b.i
