-- Deployed items that the source lacks (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
), source AS (
    SELECT d.environment, i.*
    FROM deployment d JOIN source_items i USING (repo_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
), target AS (
    SELECT d.repo_id, d.environment, i.*
    FROM deployment d JOIN workspace_items i USING (workspace_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
)
SELECT DISTINCT repo_id, environment, item_id, item_type, item_name, modified_at,
       if(unpublish_skip IS FALSE, 'delete', 'keep') AS action
FROM target
JOIN deployment USING (repo_id, environment)
ANTI JOIN source USING (repo_id, environment, item_type, item_name)
WHERE item_name IS NOT NULL
