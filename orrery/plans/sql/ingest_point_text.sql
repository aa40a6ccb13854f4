-- Accepted delivered lines as six coordinates (token and number rules of the parser).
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
  FROM tok)
SELECT file_name, line_no,
       CAST(regexp_extract(file_name, 'landing/ds([0-9]+)', 1) AS BIGINT) AS dataset_id,
       CAST(tokens[1] AS DOUBLE) AS x1, CAST(tokens[2] AS DOUBLE) AS x2,
       CAST(tokens[3] AS DOUBLE) AS x3, CAST(tokens[4] AS DOUBLE) AS x4,
       CAST(tokens[5] AS DOUBLE) AS x5, CAST(tokens[6] AS DOUBLE) AS x6, loaded_at
FROM parsed WHERE reason IS NULL
