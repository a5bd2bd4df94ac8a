-- Stretches of consecutive failed runs (DuckDB)
WITH run AS (
    SELECT *, coalesce(regexp_matches(log_text, '(^|\n)Deployment status: completed(\r?\n|$)'), false) AS succeeded,
           count(*) FILTER (succeeded) OVER (PARTITION BY repo_id, environment ORDER BY started_at, run_id) AS n_successes
    FROM deploy_runs
    WHERE log_text IS NOT NULL
), spell AS (
    SELECT repo_id, environment, n_successes, first(run_id ORDER BY started_at, run_id) AS first_run_id,
           min(started_at) AS began_at, count(*) AS n_runs
    FROM run
    WHERE NOT succeeded
    GROUP BY ALL
)
SELECT s.repo_id, s.environment, first_run_id, began_at, n_runs, r.run_id AS recovery_run_id,
       (epoch_us(r.started_at) - epoch_us(began_at)) / 1e6 AS seconds_to_recover
FROM spell s
LEFT JOIN run r ON r.repo_id = s.repo_id AND r.environment = s.environment
               AND r.succeeded AND r.n_successes = s.n_successes + 1
