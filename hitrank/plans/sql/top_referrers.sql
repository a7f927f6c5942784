-- The ninth token of every line of both logs, as a host.
WITH every_line AS (
  SELECT regexp_replace(line, '\r$', '') AS s FROM (SELECT line FROM access_lines UNION ALL SELECT line FROM edge_lines)
),
split AS (
  SELECT list_transform(regexp_extract_all(s, '("(?:\\"|[^"])*"?[^ ]*|[^ ]*)( |$)', 1), lambda x: NULLIF(
    CASE WHEN starts_with(x, '"')
         THEN replace(regexp_extract(x, '^"((?:\\"|[^"])*)', 1), '\"', '"') || regexp_extract(x, '^"(?:\\"|[^"])*"(.*)$', 1)
         ELSE x END, '')) AS t
  FROM every_line WHERE NOT regexp_full_match(s, '[ \t]*')
),
named AS (
  SELECT CASE WHEN regexp_full_match(t[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(try_strptime(substr(t[4], 2), '%d/%b/%Y:%H:%M:%S') AS DATE) END AS visitor_time,
         lower(regexp_replace(string_split(regexp_extract(t[9], '^(?i:https?)://([^/?#]*)', 1), '@')[-1], ':[0-9]+$', '')) AS referrer_host
  FROM split WHERE t[1] IS NOT NULL AND string_split(t[6], ' ')[2] IS NOT NULL AND t[7] IS NOT NULL
),
counts AS (
  SELECT referrer_host, visitor_time, count(*) AS HITS FROM named WHERE referrer_host <> '' AND visitor_time IS NOT NULL GROUP BY ALL
)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY visitor_time ORDER BY HITS DESC) AS INTEGER) AS RANK FROM counts) WHERE RANK <= 10
