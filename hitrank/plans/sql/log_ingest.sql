-- Each distinct path once, from its earliest landing, with its distinct line numbers.
WITH chosen AS (
    SELECT path, arg_min(file_id, (landed_at, file_id)) AS file_id FROM landed_files GROUP BY path
)
SELECT c.path, c.file_id, f.server,
       (SELECT count(DISTINCT line_no) FROM access_lines a WHERE a.file_id = c.file_id) AS lines
FROM chosen c JOIN landed_files f USING (file_id)
