-- The top-visitor report, appended twice to one folder and read back.
WITH report AS (
    SELECT * FROM (
        SELECT visitor, visitor_time, HITS,
               CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
        FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
    ) WHERE RANK <= 10
)
SELECT * FROM report UNION ALL SELECT * FROM report
