-- Top-10 days of each URL over the six allow-listed codes, ties kept.
SELECT * FROM (
    SELECT url, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY url ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits
          WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY ALL)
) WHERE RANK <= 10
