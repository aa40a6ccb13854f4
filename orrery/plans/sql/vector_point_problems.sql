-- Array readings that cannot be used, with the first reason that applies.
WITH v AS (SELECT vp.vec_id, vp.dataset_id, vp.coords, d.dims
           FROM vector_points vp LEFT JOIN datasets d USING (dataset_id)),
r AS (SELECT vec_id, dataset_id,
        CASE WHEN coords IS NULL THEN 'null_array'
             WHEN dims IS NULL OR len(coords) <> dims THEN 'wrong_length'
             WHEN list_bool_or(list_transform(coords, lambda x: x IS NULL)) THEN 'null_element'
             WHEN NOT list_bool_and(list_transform(coords, lambda x: coalesce(isfinite(x), false)))
               THEN 'not_finite' END AS reason,
        CAST(len(coords) AS INTEGER) AS length, dims AS expected
      FROM v)
SELECT * FROM r WHERE reason IS NOT NULL
