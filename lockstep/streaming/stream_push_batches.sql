-- Bursts of pushes to main (DuckDB)
WITH push AS (
    SELECT *, pushed_at - INTERVAL 600 SECOND
              > lag(pushed_at) OVER (PARTITION BY repo_id ORDER BY pushed_at, push_id) AS opens
    FROM (SELECT DISTINCT * FROM pushes WHERE branch = 'main')
)
SELECT repo_id, min(pushed_at) AS first_pushed_at, max(pushed_at) AS last_pushed_at, count(*) AS n_pushes,
       last(push_id ORDER BY pushed_at, push_id) AS deploy_push_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY repo_id ORDER BY pushed_at, push_id) AS burst FROM push)
GROUP BY repo_id, burst
