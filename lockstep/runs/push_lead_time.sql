-- The run that carried each push to production (DuckDB)
WITH success AS (
    SELECT * FROM deploy_runs
    WHERE environment = 'prod' AND finished_at IS NOT NULL
      AND coalesce(regexp_matches(log_text, '(^|\n)Deployment status: completed(\r?\n|$)'), false)
)
SELECT p.push_id, p.repo_id, pushed_at, run_id, (epoch_us(finished_at) - epoch_us(pushed_at)) / 1e6 AS lead_seconds,
       CASE WHEN run_id IS NOT NULL THEN r.push_id IS NOT DISTINCT FROM p.push_id END AS own_run
FROM (SELECT DISTINCT * FROM pushes WHERE branch = 'main') p
LEFT JOIN success r ON r.repo_id = p.repo_id AND r.started_at >= p.pushed_at
QUALIFY row_number() OVER (PARTITION BY p.push_id ORDER BY started_at, run_id) = 1
