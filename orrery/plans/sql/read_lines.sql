-- Every delivered line as stored.
SELECT file_name, line_no, value, loaded_at FROM point_lines
