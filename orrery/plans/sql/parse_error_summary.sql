-- Accepted and rejected line counts per delivered file and reason.
WITH dl AS (
  SELECT file_name, line_no, value, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                                 ORDER BY loaded_at DESC, value ASC) AS rk
    FROM point_lines) WHERE rk = 1),
tok AS (
  SELECT *, list_transform(regexp_extract_all(value, '[^ \t\n\x0B\f\r]+'),
                           lambda t: replace(t, ',', '')) AS tokens
  FROM dl),
parsed AS (
  SELECT *, CAST(len(tokens) AS INTEGER) AS n_tokens,
    CASE WHEN len(tokens) = 0 THEN 'blank'
         WHEN len(tokens) <> 6 THEN 'arity'
         WHEN NOT list_bool_and(list_transform(tokens, lambda t: regexp_full_match(
              t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_a_number'
         WHEN NOT list_bool_and(list_transform(tokens,
              lambda t: coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false))) THEN 'not_finite'
    END AS reason
  FROM tok),
first AS (SELECT file_name, min(loaded_at) AS first_loaded_at FROM point_lines GROUP BY file_name)
SELECT file_name, CAST(regexp_extract(file_name, 'landing/ds([0-9]+)', 1) AS BIGINT) AS dataset_id,
       count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'arity') AS n_arity,
       count(*) FILTER (WHERE reason = 'not_a_number') AS n_not_a_number,
       count(*) FILTER (WHERE reason = 'not_finite') AS n_not_finite,
       min(first.first_loaded_at) AS first_loaded_at
FROM parsed JOIN first USING (file_name) GROUP BY file_name
