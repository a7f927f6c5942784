-- Accepted records whose printed day does not parse.
SELECT file_id, line_no, visitor, time_token, status
FROM dated_records
WHERE visitor_time IS NULL AND NOT rejected
