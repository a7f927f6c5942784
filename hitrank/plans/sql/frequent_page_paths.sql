-- A session follows a, b if a's first view precedes b's last; a, b, c if a view of b lies between a's first and c's last.
WITH timed AS (
  SELECT DISTINCT visitor, visitor_time, url, status IN ('200', '302', '403', '404', '500', '501') AS page,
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
views AS (SELECT DISTINCT visitor, visitor_time, session, second, url FROM numbered WHERE page),
moving AS (
  SELECT visitor, visitor_time, session FROM views GROUP BY ALL HAVING min(second) < max(second)
),
total AS (SELECT count(*) AS n FROM moving),
spans AS (
  SELECT visitor, visitor_time, session, url, min(second) AS first, max(second) AS last, list(second) AS seconds
  FROM views JOIN moving USING (visitor, visitor_time, session) GROUP BY ALL
),
common AS (
  SELECT * FROM spans WHERE url IN (SELECT url FROM spans GROUP BY url HAVING 100 * count(*) >= (SELECT n FROM total))
),
followed AS (
  SELECT a.url || ' ' || b.url AS path FROM common a JOIN common b USING (visitor, visitor_time, session)
  WHERE a.first < b.last
  UNION ALL
  SELECT a.url || ' ' || b.url || ' ' || c.url
  FROM common a JOIN common b USING (visitor, visitor_time, session) JOIN common c USING (visitor, visitor_time, session)
  WHERE a.first < b.last AND b.first < c.last AND len(list_filter(b.seconds, lambda s: s > a.first AND s < c.last)) > 0
)
SELECT path, count(*) AS sessions FROM followed GROUP BY path HAVING 100 * count(*) >= (SELECT n FROM total)
