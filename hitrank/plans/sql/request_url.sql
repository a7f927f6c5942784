-- URL of each record: the second space-separated word of its request.
SELECT file_id, line_no, request, string_split(request, ' ')[2] AS url FROM records
