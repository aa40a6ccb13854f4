-- Every current reading standardised within its dataset (0 where sd is 0).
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
s AS (SELECT dataset_id, avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(x4) m4, avg(x5) m5, avg(x6) m6,
  coalesce(stddev_samp(x1), 0) d1, coalesce(stddev_samp(x2), 0) d2, coalesce(stddev_samp(x3), 0) d3,
  coalesce(stddev_samp(x4), 0) d4, coalesce(stddev_samp(x5), 0) d5, coalesce(stddev_samp(x6), 0) d6
  FROM cur GROUP BY dataset_id)
SELECT point_id, dataset_id,
  CASE WHEN d1 > 0 THEN (x1 - m1) / d1 ELSE 0.0 END AS s1, CASE WHEN d2 > 0 THEN (x2 - m2) / d2 ELSE 0.0 END AS s2,
  CASE WHEN d3 > 0 THEN (x3 - m3) / d3 ELSE 0.0 END AS s3, CASE WHEN d4 > 0 THEN (x4 - m4) / d4 ELSE 0.0 END AS s4,
  CASE WHEN d5 > 0 THEN (x5 - m5) / d5 ELSE 0.0 END AS s5, CASE WHEN d6 > 0 THEN (x6 - m6) / d6 ELSE 0.0 END AS s6
FROM cur JOIN s USING (dataset_id)
