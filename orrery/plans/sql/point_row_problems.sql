-- Points whose latest version is unusable, with the first reason and the bad-value count.
WITH d AS (SELECT DISTINCT * FROM point_rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC,
           x1 ASC NULLS FIRST, x2 ASC NULLS FIRST, x3 ASC NULLS FIRST, x4 ASC NULLS FIRST,
           x5 ASC NULLS FIRST, x6 ASC NULLS FIRST, observed_at ASC NULLS FIRST,
           batch ASC NULLS FIRST) AS rk
  FROM d),
chosen AS (
  SELECT point_id, dataset_id, loaded_at,
         (x1 IS NULL)::INT + (x2 IS NULL)::INT + (x3 IS NULL)::INT + (x4 IS NULL)::INT
           + (x5 IS NULL)::INT + (x6 IS NULL)::INT AS n_null,
         coalesce(isnan(x1), false)::INT + coalesce(isnan(x2), false)::INT
           + coalesce(isnan(x3), false)::INT + coalesce(isnan(x4), false)::INT
           + coalesce(isnan(x5), false)::INT + coalesce(isnan(x6), false)::INT AS n_nan,
         (NOT coalesce(isfinite(x1), false))::INT + (NOT coalesce(isfinite(x2), false))::INT
           + (NOT coalesce(isfinite(x3), false))::INT + (NOT coalesce(isfinite(x4), false))::INT
           + (NOT coalesce(isfinite(x5), false))::INT + (NOT coalesce(isfinite(x6), false))::INT AS n_bad
  FROM ranked WHERE rk = 1)
SELECT point_id, dataset_id, loaded_at,
       CASE WHEN n_null = 6 THEN 'all_null' WHEN n_null > 0 THEN 'null'
            WHEN n_nan > 0 THEN 'nan' ELSE 'infinite' END AS reason,
       CAST(n_bad AS INTEGER) AS n_bad
FROM chosen WHERE n_bad > 0
