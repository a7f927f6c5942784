-- Per day: complete hits and allow-listed hits.
SELECT visitor_time, count(*) AS hits,
       count(*) FILTER (WHERE status IN ('200', '302', '403', '404', '500', '501')) AS allowed_hits
FROM complete_hits GROUP BY visitor_time
