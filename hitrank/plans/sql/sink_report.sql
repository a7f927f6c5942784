-- The top-URL report with each row's line number in the written file.
SELECT CAST(row_number() OVER (ORDER BY visitor_time, HITS DESC, url) AS INTEGER) AS pos,
       url, visitor_time, HITS, RANK
FROM (
    SELECT * FROM (
        SELECT url, visitor_time, HITS,
               CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
        FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits
              WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY ALL)
    ) WHERE RANK <= 10
)
