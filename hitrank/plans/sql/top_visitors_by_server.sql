-- Top-10 visitors per server and day, ties kept.
SELECT * FROM (
    SELECT server, visitor, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY server, visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT f.server, h.visitor, h.visitor_time, count(*) AS HITS
          FROM complete_hits h JOIN landed_files f USING (file_id) GROUP BY ALL)
) WHERE RANK <= 10
