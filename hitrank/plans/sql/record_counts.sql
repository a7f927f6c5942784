-- Row counts of the input and of each report-job output.
SELECT 'input' AS dataset, (SELECT count(*) FROM access_lines) AS records
UNION ALL SELECT 'records', (SELECT count(*) FROM records)
UNION ALL SELECT 'rejects', (SELECT count(*) FROM records WHERE status IS NULL OR NOT regexp_matches(status, '[1-5][0-9][0-9]'))
UNION ALL SELECT 'complete_hits', (SELECT count(*) FROM complete_hits)
UNION ALL SELECT 'top_visitors', (SELECT count(*) FROM (
    SELECT dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS RANK
    FROM (SELECT visitor, visitor_time, count(*) AS HITS FROM complete_hits GROUP BY ALL)) WHERE RANK <= 10)
UNION ALL SELECT 'top_urls', (SELECT count(*) FROM (
    SELECT dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS RANK
    FROM (SELECT url, visitor_time, count(*) AS HITS FROM complete_hits
          WHERE status IN ('200', '302', '403', '404', '500', '501') GROUP BY ALL)) WHERE RANK <= 10)
