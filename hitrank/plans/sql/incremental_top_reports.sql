-- Both stored reports: top-10 visitors and top-10 URLs (six codes) per day.
SELECT 'visitors' AS report, visitor AS key, visitor_time, HITS, RANK FROM (
    SELECT visitor, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
) WHERE RANK <= 10
UNION ALL
SELECT 'urls', url, visitor_time, HITS, RANK FROM (
    SELECT url, visitor_time, HITS,
           CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK
    FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits
          WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY ALL)
) WHERE RANK <= 10
