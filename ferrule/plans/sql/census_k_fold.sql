WITH
-- labelled training rows without missing features
rows AS (SELECT DISTINCT ON (row_id) * FROM census_rows),
labels AS (SELECT DISTINCT ON (row_id) row_id, label FROM census_labels),
attached AS (SELECT r.*, l.label FROM rows r JOIN labels l USING (row_id) WHERE r.split = 'train'),
fit AS (SELECT * FROM attached WHERE COLUMNS('^f[0-9]+$') IS NOT NULL)
, numbered AS (SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) - 1 AS BIGINT) AS position FROM attached),
size AS (SELECT CAST(round_even(count(*) * 0.25, 0) AS BIGINT) AS l FROM attached)
SELECT row_id, position, position >= 1 * l AND position < 2 * l AS holdout FROM numbered, size
