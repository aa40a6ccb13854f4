-- One row per element of every valid array reading (non-null, dataset length, finite elements).
WITH v AS (SELECT vp.vec_id, vp.dataset_id, vp.coords, d.dims
           FROM vector_points vp LEFT JOIN datasets d USING (dataset_id)),
ok AS (SELECT * FROM v WHERE coords IS NOT NULL AND len(coords) = dims
         AND list_bool_and(list_transform(coords, lambda x: coalesce(isfinite(x), false))))
SELECT vec_id, dataset_id, CAST(generate_subscripts(coords, 1) AS INTEGER) AS dim,
       unnest(coords) AS value
FROM ok
