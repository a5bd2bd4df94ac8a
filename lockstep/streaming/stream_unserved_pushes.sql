-- Pushes to main without a timely production run (DuckDB)
SELECT DISTINCT push_id, repo_id, pusher, pushed_at
FROM pushes p
WHERE branch = 'main' AND NOT EXISTS (
    SELECT 1 FROM deploy_runs r
    WHERE r.push_id = p.push_id AND r.environment = 'prod'
      AND r.started_at BETWEEN p.pushed_at AND p.pushed_at + INTERVAL 15 MINUTE
)
