-- Hit columns of every record.
SELECT file_id, line_no, visitor, visitor_time, url, status FROM dated_records
