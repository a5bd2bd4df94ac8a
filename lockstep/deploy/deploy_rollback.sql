-- Steps that take production back 30 days (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
      AND workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
), latest AS (
    SELECT * FROM item_changes
    WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
      AND changed_at <= (SELECT max(changed_at) - INTERVAL 30 DAY FROM item_changes)
    QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at DESC, change_id DESC) = 1
), wanted AS (
    SELECT i.* FROM latest i JOIN deployment d USING (repo_id)
    WHERE NOT is_delete AND list_contains(d.item_types_in_scope, i.item_type)
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
), target AS (
    SELECT d.repo_id, d.environment, i.*
    FROM deployment d JOIN workspace_items i USING (workspace_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
), deployed AS (
    SELECT * FROM target WHERE item_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY item_id DESC) = 1
), step AS (
    SELECT repo_id, item_type, item_name,
           CASE WHEN w.change_id IS NULL THEN CASE WHEN NOT unpublish_skip THEN 'delete' END
                WHEN publish_skip THEN NULL
                WHEN t.item_id IS NULL THEN 'create'
                WHEN w.definition IS DISTINCT FROM t.definition THEN 'restore' END AS action,
           w.change_id, w.definition
    FROM wanted w FULL JOIN deployed t USING (repo_id, item_type, item_name) JOIN deployment USING (repo_id)
)
SELECT * FROM step WHERE action IS NOT NULL
