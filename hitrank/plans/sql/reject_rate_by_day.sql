-- Records, rejects and their share per printed day, null day included.
SELECT visitor_time, count(*) AS records, count(*) FILTER (WHERE rejected) AS rejects,
       CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) AS reject_share
FROM dated_records GROUP BY visitor_time
