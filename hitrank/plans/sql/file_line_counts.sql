-- Rows, records and rejects per landed file.
SELECT f.file_id, f.server,
       coalesce(a.n, 0) AS rows, coalesce(r.n, 0) AS records, coalesce(r.rej, 0) AS rejects
FROM landed_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM access_lines GROUP BY file_id) a USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE rejected) AS rej
           FROM dated_records GROUP BY file_id) r USING (file_id)
