SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS out_id
FROM (SELECT DISTINCT row_id FROM census_rows WHERE split = 'test')
