-- What stopped runs still have to publish (DuckDB)
WITH last_run AS (
    SELECT * FROM deploy_runs
    QUALIFY row_number() OVER (PARTITION BY repo_id, environment ORDER BY started_at DESC, run_id DESC) = 1
), deployment AS (
    SELECT * FROM deploy_settings JOIN last_run USING (repo_id, environment)
    WHERE workspace_id IS NOT NULL AND publish_skip IS NOT TRUE AND finished_at IS NULL
), source AS (
    SELECT d.environment, i.*
    FROM deployment d JOIN source_items i USING (repo_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
), attempt AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, item_type, item_name) AS n
    FROM (SELECT DISTINCT * FROM service_responses WHERE phase = 'publish')
    QUALIFY row_number() OVER (PARTITION BY run_id, item_type, item_name ORDER BY responded_at DESC, response_id DESC) = 1
)
SELECT DISTINCT run_id, repo_id, environment, item_type, item_name, coalesce(n, 0) AS n_attempts,
       http_status AS last_status
FROM source JOIN deployment USING (repo_id, environment) LEFT JOIN attempt USING (run_id, item_type, item_name)
WHERE item_name IS NOT NULL AND (http_status BETWEEN 200 AND 299) IS NOT TRUE
