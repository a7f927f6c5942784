-- Top-10 visitors per day over each path's first landing, one row per line number.
WITH keep AS (
    SELECT arg_min(file_id, (landed_at, file_id)) AS file_id FROM landed_files GROUP BY path
),
kept_hits AS (
    SELECT DISTINCT ON (file_id, line_no) *
    FROM complete_hits WHERE file_id IN (SELECT file_id FROM keep)
),
counts AS (SELECT visitor, visitor_time, count(*) AS HITS FROM kept_hits GROUP BY ALL)
SELECT * FROM (
    SELECT visitor, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM counts
) WHERE RANK <= 10
