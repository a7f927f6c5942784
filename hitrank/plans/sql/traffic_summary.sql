-- Each level of totals counted from the single hits.
WITH kept AS (
  SELECT file_id, server FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS n FROM landed_files) WHERE n = 1
),
once AS (
  SELECT DISTINCT file_id, line_no, server, visitor, visitor_time,
         CASE WHEN regexp_full_match(bytes_token, '[0-9]+') THEN TRY_CAST(bytes_token AS BIGINT) END AS size
  FROM dated_records JOIN kept USING (file_id)
  WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
)
SELECT server, visitor_time, count(*) AS hits, count(DISTINCT visitor) AS visitors, CAST(coalesce(sum(size), 0) AS DECIMAL(38, 0)) AS bytes
FROM once GROUP BY CUBE (server, visitor_time)
