-- Problems of every stored model's parameter rows against its space and k.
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
  GROUP BY model_id)
SELECT model_id, problem, n_rows FROM problems
