-- Accepted status tokens that are not listed HTTP codes.
SELECT status, count(*) AS records FROM dated_records
WHERE NOT rejected AND status NOT IN (SELECT code FROM status_codes)
GROUP BY status
