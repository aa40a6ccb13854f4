-- Every state of every point with the span of time in which it was current.
WITH settled AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, loaded_at ORDER BY x1 NULLS FIRST, x2 NULLS FIRST,
    x3 NULLS FIRST, x4 NULLS FIRST, x5 NULLS FIRST, x6 NULLS FIRST, observed_at NULLS FIRST, batch NULLS FIRST,
    dataset_id) AS place
  FROM point_rows),
states AS (
  SELECT point_id, loaded_at, dataset_id, x1 + 0.0 AS x1, x2 + 0.0 AS x2, x3 + 0.0 AS x3, x4 + 0.0 AS x4,
         x5 + 0.0 AS x5, x6 + 0.0 AS x6, observed_at
  FROM settled WHERE place = 1),
changes AS (
  SELECT *, row_number() OVER w = 1 OR dataset_id <> lag(dataset_id) OVER w
    OR x1 IS DISTINCT FROM lag(x1) OVER w OR x2 IS DISTINCT FROM lag(x2) OVER w
    OR x3 IS DISTINCT FROM lag(x3) OVER w OR x4 IS DISTINCT FROM lag(x4) OVER w
    OR x5 IS DISTINCT FROM lag(x5) OVER w OR x6 IS DISTINCT FROM lag(x6) OVER w
    OR observed_at IS DISTINCT FROM lag(observed_at) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY point_id ORDER BY loaded_at))
SELECT point_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY point_id ORDER BY loaded_at) AS valid_to,
       dataset_id, x1, x2, x3, x4, x5, x6, observed_at,
       coalesce(isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4) AND isfinite(x5) AND isfinite(x6), false) AS valid
FROM changes WHERE begins
