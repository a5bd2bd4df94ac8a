-- Items whose last call failed (DuckDB)
WITH aged AS (
    SELECT *, row_number() OVER backwards AS age,
           count(*) FILTER (http_status BETWEEN 200 AND 299) OVER backwards AS successes_since
    FROM (SELECT DISTINCT * FROM service_responses) JOIN deploy_runs USING (run_id)
    WINDOW backwards AS (
        PARTITION BY repo_id, environment, item_type, item_name ORDER BY responded_at DESC, response_id DESC)
)
SELECT repo_id, environment, item_type, item_name, max(phase) FILTER (age = 1) AS phase,
       max(http_status) FILTER (age = 1) AS last_status, count(*) AS n_failures, min(responded_at) AS failing_since,
       last_status IS NULL OR last_status = 429 OR last_status >= 500 AS retryable
FROM aged
WHERE successes_since = 0
GROUP BY repo_id, environment, item_type, item_name
