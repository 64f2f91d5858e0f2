WITH per_id AS (
    SELECT row_id, any_value(split) AS split, CAST(count(*) AS INTEGER) AS copies,
           any_value(list_value(*COLUMNS('^f[0-9]+$'))) AS x
    FROM census_rows GROUP BY row_id
),
checked AS (
    SELECT row_id, split, copies,
        CAST(len(x) - len(list_filter(x, lambda v: v IS NOT NULL)) AS INTEGER) AS null_features,
        CAST(
            (NOT coalesce(list_bool_and(list_transform(x[7:15], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[7:15], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[16:31], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[16:31], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[32:38], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[32:38], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[39:53], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[39:53], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[54:59], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[54:59], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[60:64], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[60:64], lambda v: v = 1)) = 1, false))::INT
          + (NOT coalesce(list_bool_and(list_transform(x[65:106], lambda v: v = 0 OR v = 1)) AND len(list_filter(x[65:106], lambda v: v = 1)) = 1, false))::INT
        AS INTEGER) AS bad_groups,
        row_id IN (SELECT row_id FROM census_labels) AS has_label
    FROM per_id
)
SELECT *, null_features = 0 AND bad_groups = 0 AND (split <> 'train' OR has_label) AS valid FROM checked
