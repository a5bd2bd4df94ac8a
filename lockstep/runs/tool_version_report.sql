-- Runs and failures per tool version (DuckDB)
WITH run AS (
    SELECT started_at, NOT list_contains(lines, 'Deployment status: completed') AS failed,
           [line[8:] FOR line IN lines IF starts_with(line, 'Python ')][-1] AS python,
           [line[25:] FOR line IN lines IF starts_with(line, 'Installed deploy-client ')][-1] AS client
    FROM (SELECT *, regexp_split_to_array(log_text, '\r?\n') AS lines FROM deploy_runs)
)
SELECT tool, version, min(started_at) AS first_seen_at, max(started_at) AS last_seen_at, count(*) AS n_runs,
       count(*) FILTER (failed) AS n_failed, n_failed / n_runs AS failure_share
FROM run UNPIVOT (version FOR tool IN (python, client))
GROUP BY tool, version
