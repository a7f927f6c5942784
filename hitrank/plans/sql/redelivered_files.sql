-- Paths landed more than once, first landing, and whether every landing
-- holds the same set of (line_no, line) pairs as the first.
WITH multi AS (
    SELECT path, count(*) AS landings,
           arg_min(file_id, (landed_at, file_id)) AS first_file_id
    FROM landed_files GROUP BY path HAVING count(*) > 1
),
pairs AS (SELECT DISTINCT file_id, line_no, line FROM access_lines),
landing_sets AS (
    SELECT m.path, f.file_id, m.first_file_id,
           (SELECT list(struct_pack(n := line_no, l := line) ORDER BY line_no, line)
            FROM pairs p WHERE p.file_id = f.file_id) AS s
    FROM multi m JOIN landed_files f USING (path)
)
SELECT m.path, m.landings, m.first_file_id,
       bool_and(coalesce(ls.s, []) = coalesce(fs.s, [])) AS identical
FROM multi m
JOIN landing_sets ls USING (path)
JOIN landing_sets fs ON fs.path = m.path AND fs.file_id = m.first_file_id
GROUP BY ALL
