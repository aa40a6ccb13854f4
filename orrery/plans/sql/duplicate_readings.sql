-- Points delivered more than once: row, version and coordinate-version counts.
WITH per_row AS (
  SELECT point_id, dataset_id, x1, x2, x3, x4, x5, x6, observed_at, loaded_at, batch, count(*) AS n
  FROM point_rows GROUP BY ALL)
SELECT point_id, min(dataset_id) AS dataset_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
       count(DISTINCT (x1, x2, x3, x4, x5, x6)) AS n_coordinate_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (x1, x2, x3, x4, x5, x6)) > 1 AS changed
FROM per_row GROUP BY point_id HAVING sum(n) >= 2
