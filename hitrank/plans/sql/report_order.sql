-- Top-10 visitor report rows with their place in report order within the day.
SELECT visitor, visitor_time, HITS, RANK,
       CAST(row_number() OVER (PARTITION BY visitor_time ORDER BY HITS DESC, visitor) AS INTEGER) AS pos
FROM (
    SELECT * FROM (
        SELECT visitor, visitor_time, HITS,
               CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
        FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
    ) WHERE RANK <= 10
)
