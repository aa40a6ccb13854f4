-- Bad-value counts and finite-value statistics per dataset and coordinate, over every row.
WITH long AS (
  SELECT dataset_id, 1 AS dim, x1 AS v FROM point_rows UNION ALL
  SELECT dataset_id, 2, x2 FROM point_rows UNION ALL
  SELECT dataset_id, 3, x3 FROM point_rows UNION ALL
  SELECT dataset_id, 4, x4 FROM point_rows UNION ALL
  SELECT dataset_id, 5, x5 FROM point_rows UNION ALL
  SELECT dataset_id, 6, x6 FROM point_rows)
SELECT dataset_id, dim, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE isinf(v)) AS n_infinite,
       count(*) FILTER (WHERE v = 0) AS n_zero,
       min(v) FILTER (WHERE isfinite(v)) AS min, max(v) FILTER (WHERE isfinite(v)) AS max,
       avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_samp(v) FILTER (WHERE isfinite(v)) AS sd
FROM long GROUP BY ALL
