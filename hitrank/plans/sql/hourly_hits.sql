-- Complete hits per printed day and hour.
SELECT visitor_time, CAST(substr(r.time_token, 14, 2) AS INTEGER) AS hour, count(*) AS hits
FROM dated_records r
WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
