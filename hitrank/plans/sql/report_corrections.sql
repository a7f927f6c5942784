-- Both editions of both top-10 reports, ranked from the hits of each path's first landing.
WITH keep AS (
    SELECT arg_min(file_id, (landed_at, file_id)) AS file_id, arg_min(landed_at, (landed_at, file_id)) AS landed_at
    FROM landed_files GROUP BY path
),
once AS (SELECT DISTINCT ON (file_id, line_no) * FROM complete_hits JOIN keep USING (file_id)),
keyed AS (
    SELECT 'visitors' AS report, visitor AS key, visitor_time, landed_at FROM once
    UNION ALL
    SELECT 'urls', url, visitor_time, landed_at FROM once WHERE status IN ('200', '302', '403', '404', '500', '501')
),
editions AS (
    SELECT 'old' AS edition, report, key, visitor_time, count(*) AS hits FROM keyed
    WHERE landed_at < visitor_time + INTERVAL 2 DAY GROUP BY ALL
    UNION ALL
    SELECT 'new', report, key, visitor_time, count(*) FROM keyed GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY edition, report, visitor_time ORDER BY hits DESC) AS INTEGER) AS rank
    FROM editions
),
side_by_side AS (
    SELECT report, key, visitor_time,
           max(hits) FILTER (edition = 'old') AS old_hits, max(rank) FILTER (edition = 'old') AS old_rank,
           max(hits) FILTER (edition = 'new') AS new_hits, max(rank) FILTER (edition = 'new') AS new_rank
    FROM ranked WHERE rank <= 10 GROUP BY ALL
)
SELECT * FROM side_by_side
WHERE old_hits IS DISTINCT FROM new_hits OR old_rank IS DISTINCT FROM new_rank
