-- The six coordinates of every current reading as one array.
WITH cur AS (
WITH d AS (SELECT DISTINCT * FROM point_rows),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY point_id) AS n_versions,
         row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC,
           x1 ASC NULLS FIRST, x2 ASC NULLS FIRST, x3 ASC NULLS FIRST, x4 ASC NULLS FIRST,
           x5 ASC NULLS FIRST, x6 ASC NULLS FIRST, observed_at ASC NULLS FIRST,
           batch ASC NULLS FIRST) AS rk
  FROM d)
SELECT point_id, dataset_id,
       CASE WHEN x1 = 0 THEN 0.0 ELSE x1 END AS x1, CASE WHEN x2 = 0 THEN 0.0 ELSE x2 END AS x2,
       CASE WHEN x3 = 0 THEN 0.0 ELSE x3 END AS x3, CASE WHEN x4 = 0 THEN 0.0 ELSE x4 END AS x4,
       CASE WHEN x5 = 0 THEN 0.0 ELSE x5 END AS x5, CASE WHEN x6 = 0 THEN 0.0 ELSE x6 END AS x6,
       observed_at, loaded_at, batch, CAST(n_versions AS INTEGER) AS n_versions
FROM ranked
WHERE rk = 1 AND isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4)
  AND isfinite(x5) AND isfinite(x6)
)
SELECT point_id, dataset_id, [x1, x2, x3, x4, x5, x6] AS features FROM cur
