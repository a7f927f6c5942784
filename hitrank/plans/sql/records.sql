-- Eight-token records of access_lines, tokenized with regular expressions
-- rather than a CSV parser: each token is a quoted run (which loses its
-- quotes and turns \" into ") or a run of non-spaces, followed by a space or
-- the line end; empty tokens are null.
WITH lines AS (
    SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS s
    FROM access_lines
),
pieces AS (
    SELECT file_id, line_no,
           list_transform(
               regexp_extract_all(s, '("(?:\\"|[^"])*"?[^ ]*|[^ ]*)( |$)', 1),
               lambda x: NULLIF(CASE WHEN starts_with(x, '"')
                                THEN replace(regexp_extract(x, '^"((?:\\"|[^"])*)', 1), '\"', '"')
                                     || regexp_extract(x, '^"(?:\\"|[^"])*"(.*)$', 1)
                                ELSE x END, '')) AS t
    FROM lines
    WHERE NOT regexp_full_match(s, '[ \t]*')
)
SELECT file_id, line_no,
       t[1] AS visitor, t[2] AS ident, t[3] AS auth_user, t[4] AS time_token,
       t[5] AS zone_token, t[6] AS request, t[7] AS status, t[8] AS bytes_token
FROM pieces
