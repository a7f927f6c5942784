-- Records with their printed day (only an exact [dd/Mon/yyyy:HH:mm:ss token
-- with a real calendar date) and URL (second word of the request).
SELECT *,
       CASE WHEN regexp_full_match(time_token,
                 '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(try_strptime(substr(time_token, 2), '%d/%b/%Y:%H:%M:%S') AS DATE) END AS visitor_time,
       string_split(request, ' ')[2] AS url,
       status IS NULL OR NOT regexp_matches(status, '[1-5][0-9][0-9]') AS rejected
FROM records
