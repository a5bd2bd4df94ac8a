-- Production workspaces after all changes that apply (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
      AND workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
), listed AS (
    SELECT i.* FROM workspace_items i JOIN deployment USING (workspace_id)
    WHERE item_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_type, item_name ORDER BY item_id DESC) = 1
), deciding AS (
    SELECT * FROM item_changes i JOIN deployment d USING (repo_id)
    WHERE branch = 'main' AND item_name IS NOT NULL AND list_contains(d.item_types_in_scope, i.item_type)
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
      AND if(is_delete, unpublish_skip IS FALSE, publish_skip IS NOT TRUE)
    QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT workspace_id, item_type, item_name, if(c.change_id IS NULL, l.definition, c.definition) AS definition, change_id
FROM listed l FULL JOIN deciding c USING (workspace_id, item_type, item_name)
WHERE c.is_delete IS NOT TRUE
