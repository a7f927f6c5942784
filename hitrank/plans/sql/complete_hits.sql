-- Hits with all four hit columns present.
SELECT * FROM hits
WHERE visitor IS NOT NULL AND visitor_time IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
