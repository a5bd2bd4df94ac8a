-- Runs per day and environment (DuckDB)
WITH run AS (
    SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS micros,
           coalesce(regexp_matches(log_text, '(^|\n)Deployment status: completed(\r?\n|$)'), false) AS succeeded
    FROM deploy_runs
)
SELECT started_at::DATE AS run_date, environment, count(*) AS n_runs, count(DISTINCT repo_id) AS n_repos,
       count(*) FILTER (succeeded) AS n_succeeded, count(*) FILTER (exit_code = 0 AND NOT succeeded) AS n_silent,
       count(*) FILTER (finished_at IS NULL) AS n_stopped,
       median(micros) FILTER (succeeded AND micros >= 0) / 1e6 AS median_seconds
FROM run
GROUP BY ALL
