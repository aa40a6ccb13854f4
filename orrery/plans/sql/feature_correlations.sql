-- Pearson correlation and sample covariance of every ordered pair of coordinates per dataset.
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
),
long AS (
  SELECT point_id, dataset_id, 1 AS dim, x1 AS v FROM cur UNION ALL SELECT point_id, dataset_id, 2, x2 FROM cur UNION ALL
  SELECT point_id, dataset_id, 3, x3 FROM cur UNION ALL SELECT point_id, dataset_id, 4, x4 FROM cur UNION ALL
  SELECT point_id, dataset_id, 5, x5 FROM cur UNION ALL SELECT point_id, dataset_id, 6, x6 FROM cur),
pairs AS (SELECT a.dataset_id, a.dim AS dim_a, b.dim AS dim_b, a.v AS va, b.v AS vb
          FROM long a JOIN long b ON a.point_id = b.point_id)
SELECT dataset_id, dim_a, dim_b,
  CASE WHEN count(*) < 2 OR stddev_samp(va) = 0 OR stddev_samp(vb) = 0 THEN NULL
       WHEN dim_a = dim_b THEN 1.0 ELSE greatest(-1.0, least(1.0, covar_samp(va, vb) / (stddev_samp(va) * stddev_samp(vb)))) END AS corr,
  covar_samp(va, vb) AS covar
FROM pairs GROUP BY dataset_id, dim_a, dim_b
