-- Top-10 status values per day by complete hits, ties kept.
SELECT * FROM (
    SELECT status, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT status, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
) WHERE RANK <= 10
