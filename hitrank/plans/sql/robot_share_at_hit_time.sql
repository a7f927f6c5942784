-- For every hit, the last label set at or before its printed time.
WITH labels AS (SELECT visitor, labelled_at, max(label) AS label FROM host_labels GROUP BY ALL),
timed AS (
  SELECT visitor, visitor_time, try_strptime(substr(time_token, 2), '%d/%b/%Y:%H:%M:%S') AS hit_at FROM dated_records
  WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
),
labelled AS (
  SELECT t.visitor_time, l.label FROM timed t ASOF LEFT JOIN labels l ON t.visitor = l.visitor AND t.hit_at >= l.labelled_at
)
SELECT visitor_time, count(*) AS hits, count(*) FILTER (label = 'robot') AS robot_hits,
       count(*) FILTER (label = 'human') AS human_hits, count(*) FILTER (label IS NULL) AS unlabelled_hits
FROM labelled GROUP BY visitor_time
