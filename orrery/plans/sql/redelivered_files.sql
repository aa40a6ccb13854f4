-- Files whose ordered line values repeat an earlier file's under another name.
WITH dl AS (
  SELECT file_name, line_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                                 ORDER BY loaded_at DESC, value ASC) AS rk
    FROM point_lines) WHERE rk = 1),
f AS (SELECT file_name, count(*) AS n_lines, list(value ORDER BY line_no) AS content
      FROM dl GROUP BY file_name),
fl AS (SELECT file_name, min(loaded_at) AS first_loaded FROM point_lines GROUP BY file_name),
ff AS (SELECT * FROM f JOIN fl USING (file_name))
SELECT a.file_name, arg_min(b.file_name, (b.first_loaded, b.file_name)) AS original, a.n_lines
FROM ff a JOIN ff b ON a.content = b.content
 AND (b.first_loaded < a.first_loaded OR (b.first_loaded = a.first_loaded AND b.file_name < a.file_name))
GROUP BY a.file_name, a.n_lines
