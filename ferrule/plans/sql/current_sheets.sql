WITH
-- shared: canonical feature names and the latest delivery per (station, day, feature)
canon(name) AS (
    VALUES ('AMB_TEMP'), ('CH4'), ('CO'), ('NMHC'), ('NO'), ('NO2'), ('NOx'), ('O3'), ('PM10'),
           ('PM2.5'), ('RAINFALL'), ('RH'), ('SO2'), ('THC'), ('WD_HR'), ('WIND_DIREC'), ('WIND_SPEED'), ('WS_HR')
),
tagged AS (
    SELECT r.*, c.name AS canon, CAST(try_strptime(r.obs_date, '%Y/%m/%d') AS DATE) AS day
    FROM air_readings r
    JOIN canon c ON upper(regexp_replace(r.feature, '^\s+|\s+$', '', 'g')) = upper(c.name)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, day, canon ORDER BY loaded_at DESC, feature ASC) AS rn
    FROM tagged WHERE day IS NOT NULL
),
current_sheets AS (
    SELECT station_id, day, canon AS feature, h0, h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12,
           h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, loaded_at
    FROM ranked WHERE rn = 1
),
cells AS (
    SELECT station_id, day, feature, CAST(substr(hour_col, 2) AS INTEGER) AS hour, raw
    FROM current_sheets UNPIVOT INCLUDE NULLS (raw FOR hour_col IN (COLUMNS('^h[0-9]+$')))
),
parsed AS (
    SELECT *,
        regexp_replace(raw, '^\s+|\s+$', '', 'g') AS trimmed,
        regexp_replace(translate(raw, '#*x', ''), '^\s+|\s+$', '', 'g') AS cleaned
    FROM cells
),
readings AS (
    SELECT station_id, day, feature, hour, raw, trimmed, cleaned,
        CASE
            WHEN raw IS NULL OR regexp_full_match(raw, '\s*') OR trimmed = 'NR' THEN 0.0
            WHEN regexp_full_match(cleaned, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(cleaned AS DOUBLE)
            ELSE NULL
        END AS value
    FROM parsed
),
repaired AS (
    SELECT *,
        CASE
            WHEN feature = 'CH4' AND value = 0 THEN 1.9
            WHEN feature = 'PM10' AND value = 1000 THEN 0.0
            WHEN feature = 'SO2' AND (value < 0 OR value > 10) THEN 0.0
            ELSE value
        END AS fixed,
        coalesce((feature = 'CH4' AND value = 0) OR (feature = 'PM10' AND value = 1000)
                 OR (feature = 'SO2' AND (value < 0 OR value > 10)), false) AS was_repaired
    FROM readings
)
SELECT * FROM current_sheets
