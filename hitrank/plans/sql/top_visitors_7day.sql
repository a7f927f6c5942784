-- Top-10 visitors over the seven days ending on each day with hits.
WITH days AS (SELECT DISTINCT visitor_time AS d FROM complete_hits),
windowed AS (
    SELECT h.visitor, days.d AS visitor_time, count(*) AS HITS
    FROM complete_hits h JOIN days
      ON h.visitor_time BETWEEN days.d - INTERVAL 6 DAY AND days.d
    GROUP BY ALL
)
SELECT * FROM (
    SELECT visitor, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM windowed
) WHERE RANK <= 10
