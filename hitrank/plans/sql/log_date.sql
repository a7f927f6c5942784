-- Printed day of each record.
SELECT file_id, line_no, time_token, visitor_time FROM dated_records
