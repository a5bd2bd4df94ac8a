-- The printed result of every run (DuckDB)
SELECT run_id, repo_id, environment,
       [line[20:] FOR line IN lines IF starts_with(line, 'Deployment status: ')][-1] AS status,
       [line[10:] FOR line IN lines IF starts_with(line, 'Message: ')][-1] AS message,
       [line[22:] FOR line IN lines IF starts_with(line, 'Collected responses: ')][-1] AS responses,
       CASE WHEN finished_at IS NULL THEN 'stopped' WHEN exit_code IS DISTINCT FROM 0 THEN 'crashed'
            WHEN status IS NULL THEN 'unknown' WHEN status = 'completed' THEN 'completed'
            ELSE 'silent_failure' END AS outcome
FROM (SELECT *, regexp_split_to_array(log_text, '\r?\n') AS lines FROM deploy_runs)
