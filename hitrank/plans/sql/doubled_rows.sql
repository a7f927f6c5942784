-- (file_id, line_no) pairs stored more than once.
SELECT file_id, line_no, count(*) AS copies, any_value(line) AS line
FROM access_lines GROUP BY file_id, line_no HAVING count(*) > 1
