-- Each comma-free token as a double; null when not a finite decimal number.
WITH dl AS (
  SELECT file_name, line_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                                 ORDER BY loaded_at DESC, value ASC) AS rk
    FROM point_lines) WHERE rk = 1)
SELECT file_name, line_no,
       list_transform(list_transform(regexp_extract_all(value, '[^ \t\n\x0B\f\r]+'),
                                     lambda t: replace(t, ',', '')),
                      lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                 AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)
                            THEN TRY_CAST(t AS DOUBLE) END) AS "values"
FROM dl
