-- Sessions numbered one by one, then measured from first to last hit.
WITH timed AS (
  SELECT visitor, visitor_time,
         CAST(substr(r.time_token, 14, 2) AS BIGINT) * 3600 + CAST(substr(r.time_token, 17, 2) AS BIGINT) * 60
           + CAST(substr(r.time_token, 20, 2) AS BIGINT) AS second
  FROM dated_records r
  WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
),
starts AS (
  SELECT *, second - lag(second) OVER (PARTITION BY visitor, visitor_time ORDER BY second) >= 1800 AS after_pause FROM timed
),
numbered AS (
  SELECT *, sum(CASE WHEN after_pause THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor, visitor_time ORDER BY second ROWS UNBOUNDED PRECEDING) AS session
  FROM starts
),
measured AS (
  SELECT visitor, visitor_time, session, max(second) - min(second) AS seconds FROM numbered GROUP BY ALL
)
SELECT visitor, visitor_time, count(*) AS sessions, CAST(avg(seconds) AS DOUBLE) AS mean_seconds
FROM measured GROUP BY visitor, visitor_time
