-- Start-up checks of each distinct submitted run.
SELECT run_id, reason IS NULL AS valid, reason, "fetch" FROM (
    SELECT DISTINCT run_id,
           CASE WHEN top_n IS NULL OR top_n <= 0 THEN 'top_n'
                WHEN status_allow IS NULL THEN 'status_allow'
                WHEN input_path IS NULL OR input_path = '' THEN 'input_path'
                WHEN output_dir IS NULL THEN 'output_dir' END AS reason,
           source_url IS NOT NULL AND source_url <> '' AS "fetch"
    FROM report_runs
)
