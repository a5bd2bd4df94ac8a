-- Actions that promote each test workspace to production (DuckDB)
WITH exclusive AS (
    SELECT * FROM deploy_settings
    WHERE workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
), deployment AS (
    SELECT p.*, t.workspace_id AS test_workspace_id
    FROM exclusive p JOIN exclusive t USING (repo_id)
    WHERE p.environment = 'prod' AND t.environment = 'test'
), source AS (
    SELECT d.repo_id, d.environment, i.*
    FROM deployment d JOIN workspace_items i ON i.workspace_id = d.test_workspace_id
    WHERE list_contains(d.item_types_in_scope, i.item_type)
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
    SELECT repo_id, environment, d.workspace_id, item_type, item_name, t.item_id,
           s.definition AS tested, t.definition AS live,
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
SELECT repo_id, item_type, item_name, action,
       CASE WHEN action IN ('create', 'update') THEN tested WHEN action <> 'delete' THEN live END AS definition_after
FROM plan
