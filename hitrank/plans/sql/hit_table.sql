-- Complete hits of each path's first landing, one per line number, with UTC time and sizes.
WITH kept AS (
  SELECT file_id FROM (SELECT file_id, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS n FROM landed_files) WHERE n = 1
)
SELECT DISTINCT file_id, line_no, visitor, visitor_time,
       CASE WHEN regexp_full_match(zone_token, '[+-]([01][0-9]|2[0-3])[0-5][0-9]\]') THEN
         try_strptime(substr(time_token, 2), '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN zone_token[1] = '-' THEN -1 ELSE 1 END)
           * to_minutes(60 * CAST(substr(zone_token, 2, 2) AS INTEGER) + CAST(substr(zone_token, 4, 2) AS INTEGER)) END AS requested_at,
       string_split(request, ' ')[1] AS method, url, status,
       CASE WHEN regexp_full_match(bytes_token, '[0-9]+') THEN TRY_CAST(bytes_token AS BIGINT) END AS bytes
FROM dated_records SEMI JOIN kept USING (file_id)
WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
