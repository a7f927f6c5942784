-- Rows the report job writes to each of its three folders.
WITH visitors AS (
    SELECT dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS RANK
    FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)
),
urls AS (
    SELECT dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS RANK
    FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits
          WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY ALL)
)
SELECT 'rejects' AS output, (SELECT count(*) FROM dated_records WHERE rejected) AS records
UNION ALL SELECT 'top_visitors', (SELECT count(*) FROM visitors WHERE RANK <= 10)
UNION ALL SELECT 'top_urls', (SELECT count(*) FROM urls WHERE RANK <= 10)
