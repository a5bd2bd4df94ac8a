-- All workspaces after deploying production (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
      AND workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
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
), rejected AS (
    SELECT repo_id, environment FROM source
    GROUP BY repo_id, environment, item_type, item_name HAVING item_name IS NULL OR count(*) > 1
    UNION
    SELECT repo_id, environment FROM target
    GROUP BY repo_id, environment, item_type, item_name HAVING item_name IS NULL OR count(*) > 1
), plan AS (
    SELECT repo_id, environment, d.workspace_id, item_type, item_name, t.item_id, s.description, s.definition,
           CASE WHEN s.item_type IS NULL THEN if(d.unpublish_skip IS FALSE, 'delete', 'keep')
                WHEN d.publish_skip THEN 'skip_publish'
                WHEN t.item_type IS NULL THEN 'create'
                WHEN s.definition IS NOT DISTINCT FROM t.definition
                 AND s.description IS NOT DISTINCT FROM t.description THEN 'unchanged'
                ELSE 'update' END AS action
    FROM source s
    FULL JOIN target t USING (repo_id, environment, item_type, item_name)
    JOIN deployment d USING (repo_id, environment)
    ANTI JOIN rejected USING (repo_id, environment)
)
SELECT workspace_id, item_id, item_type, item_name, description, definition
FROM workspace_items
WHERE item_id NOT IN (SELECT item_id FROM plan WHERE action IN ('update', 'unchanged', 'delete'))
UNION ALL
SELECT workspace_id, item_id, item_type, item_name, description, definition
FROM plan
WHERE action IN ('create', 'update', 'unchanged')
