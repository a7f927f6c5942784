-- Top-10 URLs per day by 404 hits, ties kept.
SELECT * FROM (
    SELECT url, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits WHERE status = '404' GROUP BY ALL)
) WHERE RANK <= 10
