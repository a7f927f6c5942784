-- Complete hits per visitor and day.
SELECT visitor, visitor_time, count(*) AS hits FROM complete_hits GROUP BY ALL
