-- Dated records per printed day and landing lag in days, clamped to 0..2.
SELECT r.visitor_time,
       CAST(least(greatest(date_diff('day', r.visitor_time, CAST(f.landed_at AS DATE)), 0), 2) AS INTEGER) AS lag_days,
       count(*) AS records
FROM dated_records r JOIN landed_files f USING (file_id)
WHERE r.visitor_time IS NOT NULL
GROUP BY ALL
