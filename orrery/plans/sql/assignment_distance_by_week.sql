-- Weekly (ISO, Monday) distance of current readings to their active model's centroids.
WITH p AS (SELECT DISTINCT ON (model_id, kind, slot, dim) * FROM model_params),
m AS (SELECT *, CASE WHEN space = 'pca' THEN coalesce(n_components, 0) ELSE 6 END AS w,
             coalesce(n_components, 0) AS n FROM models),
c1 AS (SELECT model_id, unnest(range(0, greatest(k, 0))) AS slot, w FROM m),
want AS (
  SELECT model_id, 'centroid' AS kind, slot, unnest(range(1, w + 1)) AS dim FROM c1
  UNION ALL
  SELECT model_id, kind, NULL::INTEGER AS slot, unnest(range(1, 7)) AS dim
  FROM (SELECT model_id, unnest(['scale_mean', 'scale_sd']) AS kind FROM m WHERE space IN ('scaled', 'pca'))
  UNION ALL
  SELECT model_id, 'pc_loading', slot, unnest(range(1, 7)) AS dim
  FROM (SELECT model_id, unnest(range(1, n + 1)) AS slot FROM m WHERE space = 'pca')
  UNION ALL
  SELECT model_id, 'pc_explained', unnest(range(1, n + 1)) AS slot, NULL::INTEGER FROM m WHERE space = 'pca'),
dots AS (
  SELECT a.model_id, a.slot AS ca, b.slot AS cb, sum(a.value * b.value) AS dot
  FROM p a JOIN p b ON a.model_id = b.model_id AND a.dim = b.dim AND a.slot <= b.slot
  WHERE a.kind = 'pc_loading' AND b.kind = 'pc_loading' GROUP BY ALL),
problems AS (
  SELECT model_id, 'missing' AS problem, count(*) AS n_rows FROM want w
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.model_id = w.model_id AND p.kind = w.kind
                    AND p.slot IS NOT DISTINCT FROM w.slot AND p.dim IS NOT DISTINCT FROM w.dim)
  GROUP BY model_id
  UNION ALL
  SELECT model_id, 'extra', count(*) FROM p
  WHERE NOT EXISTS (SELECT 1 FROM want w WHERE p.model_id = w.model_id AND p.kind = w.kind
                    AND p.slot IS NOT DISTINCT FROM w.slot AND p.dim IS NOT DISTINCT FROM w.dim)
  GROUP BY model_id
  UNION ALL
  SELECT model_id, 'not_finite', count(*) FROM p WHERE NOT isfinite(value) GROUP BY model_id
  UNION ALL
  SELECT model_id, 'zero_sd', count(*) FROM p WHERE kind = 'scale_sd' AND value = 0 GROUP BY model_id
  UNION ALL
  SELECT model_id, 'not_orthonormal', count(*) FROM dots
  WHERE NOT coalesce(abs(dot - CASE WHEN ca = cb THEN 1.0 ELSE 0.0 END) <= 1e-6, false)
  GROUP BY model_id),
usable AS (SELECT * FROM models WHERE model_id NOT IN
           (SELECT model_id FROM problems WHERE problem <> 'zero_sd')),
cur AS (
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
xl AS (SELECT point_id, dataset_id, 1 AS j, x1 AS x FROM cur UNION ALL SELECT point_id, dataset_id, 2, x2 FROM cur
       UNION ALL SELECT point_id, dataset_id, 3, x3 FROM cur UNION ALL SELECT point_id, dataset_id, 4, x4 FROM cur
       UNION ALL SELECT point_id, dataset_id, 5, x5 FROM cur UNION ALL SELECT point_id, dataset_id, 6, x6 FROM cur),
sl AS (SELECT u.model_id, u.space, xl.point_id, xl.dataset_id, xl.j,
              CASE WHEN u.space = 'raw' THEN xl.x
                   WHEN sd.value <> 0 THEN (xl.x - mu.value) / sd.value ELSE 0.0 END AS s
       FROM usable u JOIN xl ON xl.dataset_id = u.dataset_id
       LEFT JOIN p mu ON mu.model_id = u.model_id AND mu.kind = 'scale_mean' AND mu.dim = xl.j
       LEFT JOIN p sd ON sd.model_id = u.model_id AND sd.kind = 'scale_sd' AND sd.dim = xl.j),
z AS (SELECT model_id, point_id, dataset_id, j AS dim, s AS z FROM sl WHERE space <> 'pca'
      UNION ALL
      SELECT sl.model_id, sl.point_id, sl.dataset_id, l.slot AS dim, sum(sl.s * l.value) AS z
      FROM sl JOIN p l ON l.model_id = sl.model_id AND l.kind = 'pc_loading' AND l.dim = sl.j
      WHERE sl.space = 'pca' GROUP BY ALL),
d2 AS (SELECT z.model_id, z.point_id, z.dataset_id, c.slot, sum((z.z - c.value) * (z.z - c.value)) AS d2
       FROM z JOIN p c ON c.model_id = z.model_id AND c.kind = 'centroid' AND c.dim = z.dim
       GROUP BY ALL),
scored AS (SELECT model_id, point_id, dataset_id, CAST(arg_min(slot, (d2, slot)) AS INTEGER) AS cluster,
                  sqrt(min(d2)) AS distance FROM d2 GROUP BY ALL),
active AS (SELECT model_id FROM (
  SELECT model_id, row_number() OVER (PARTITION BY dataset_id ORDER BY fitted_at DESC, model_id DESC) AS rk
  FROM models WHERE status = 'active') WHERE rk = 1 AND model_id IN (SELECT model_id FROM usable))
, act AS (SELECT s.*, c.observed_at FROM scored s JOIN cur c USING (point_id)
          WHERE s.model_id IN (SELECT model_id FROM active)),
overall AS (SELECT model_id, avg(distance) AS mean_all FROM act GROUP BY model_id)
SELECT a.model_id, a.dataset_id,
       CAST(date_trunc('week', a.observed_at AT TIME ZONE 'UTC') AS DATE) AS week,
       count(*) AS n_points, avg(a.distance) AS mean_distance, max(a.distance) AS max_distance,
       count(*) FILTER (WHERE a.distance > 2 * o.mean_all) / count(*) AS share_far
FROM act a JOIN overall o USING (model_id)
GROUP BY a.model_id, a.dataset_id, week
