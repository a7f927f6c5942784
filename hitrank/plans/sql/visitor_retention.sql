-- Visitors of each first day, counted on every day they came.
WITH days AS (SELECT DISTINCT visitor, visitor_time FROM complete_hits),
firsts AS (SELECT visitor, min(visitor_time) AS first_day FROM days GROUP BY visitor),
counts AS (
  SELECT first_day, CAST(visitor_time - first_day AS INTEGER) AS days_later, count(*) AS visitors
  FROM days JOIN firsts USING (visitor) GROUP BY ALL
)
SELECT c.first_day, c.days_later, c.visitors, c.visitors / n.visitors AS share
FROM counts c JOIN counts n ON n.first_day = c.first_day AND n.days_later = 0
