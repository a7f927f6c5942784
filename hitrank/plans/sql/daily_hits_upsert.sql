-- The merged table equals complete hits per visitor and day over all lines.
SELECT visitor, visitor_time, count(*) AS hits FROM complete_hits GROUP BY ALL
