-- One production run request per push to main (DuckDB)
SELECT DISTINCT push_id, repo_id, pushed_at, 'prod' AS environment, workspace_id,
       if(workspace_id IS NULL, 'no_target', 'queued') AS state
FROM pushes LEFT JOIN (FROM deploy_settings WHERE environment = 'prod') USING (repo_id)
WHERE branch = 'main'
