-- Exact distinct visitors and hits per day.
SELECT visitor_time, count(DISTINCT visitor) AS visitors, count(*) AS hits
FROM complete_hits GROUP BY visitor_time
