-- Complete hits per day and status class, unlisted statuses as unknown.
SELECT h.visitor_time, coalesce(c.code_class, 'unknown') AS code_class, count(*) AS hits
FROM complete_hits h LEFT JOIN status_codes c ON c.code = h.status
GROUP BY ALL
