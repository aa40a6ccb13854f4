-- Tokens with every comma deleted.
WITH dl AS (
  SELECT file_name, line_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                                 ORDER BY loaded_at DESC, value ASC) AS rk
    FROM point_lines) WHERE rk = 1)
SELECT file_name, line_no, list_transform(regexp_extract_all(value, '[^ \t\n\x0B\f\r]+'), lambda t: replace(t, ',', '')) AS tokens FROM dl
