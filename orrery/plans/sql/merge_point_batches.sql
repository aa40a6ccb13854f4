-- The chosen version of every point over all load days, before the validity filter.
WITH d AS (SELECT DISTINCT * FROM point_rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC,
           x1 ASC NULLS FIRST, x2 ASC NULLS FIRST, x3 ASC NULLS FIRST, x4 ASC NULLS FIRST,
           x5 ASC NULLS FIRST, x6 ASC NULLS FIRST, observed_at ASC NULLS FIRST,
           batch ASC NULLS FIRST) AS rk
  FROM d)
SELECT point_id, dataset_id, x1, x2, x3, x4, x5, x6, observed_at, loaded_at, batch,
       coalesce(isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4)
                AND isfinite(x5) AND isfinite(x6), false) AS valid
FROM ranked WHERE rk = 1
