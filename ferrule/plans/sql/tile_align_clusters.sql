WITH raw AS (
    SELECT tile_id, CASE WHEN CAST(('0x' || substr(hex(pixels), 1, 2)) AS INTEGER) >= 128 THEN 1 ELSE 0 END AS raw
    FROM tile_images
),
vote AS (
    SELECT sum(r.raw) * 2 > count(*) AS flip
    FROM raw r JOIN tile_anchors a USING (tile_id) WHERE a.cluster = 0
)
SELECT tile_id, CAST(CASE WHEN flip THEN 1 - raw ELSE raw END AS INTEGER) AS cluster FROM raw, vote
