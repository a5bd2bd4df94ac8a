-- Runs that overlap on a workspace, by comparing every pair (DuckDB)
WITH run AS (
    SELECT run_id, workspace_id, started_at, finished_at
    FROM deploy_runs JOIN deploy_settings USING (repo_id, environment)
    WHERE finished_at > started_at
)
SELECT a.run_id, workspace_id, count(*) AS n_overlaps,
       bool_or(b.started_at > a.started_at AND b.finished_at < a.finished_at) AS overtaken
FROM run a JOIN run b USING (workspace_id)
WHERE a.run_id <> b.run_id AND a.started_at < b.finished_at AND b.started_at < a.finished_at
GROUP BY ALL
