-- Dense rank of each visitor's daily hits within its day.
SELECT visitor, visitor_time, HITS,
       CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
