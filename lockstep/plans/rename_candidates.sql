-- New items and orphans that alone share a definition or a spelling (DuckDB)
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
), side AS (
    SELECT 'source' AS side, repo_id, environment, item_type, item_name, description, definition FROM source
    UNION ALL
    SELECT 'target', repo_id, environment, item_type, item_name, description, definition FROM target
), lone AS (
    SELECT * FROM side WHERE item_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY repo_id, environment, item_type, item_name) = 1
), clue AS (
    SELECT *, 'same_definition' AS reason, definition AS value FROM lone WHERE definition <> ''
    UNION ALL
    SELECT *, 'spelling',
           translate(trim(nfc_normalize(item_name), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM lone
)
SELECT repo_id, environment, item_type, o.item_name AS old_name, n.item_name AS new_name, reason
FROM clue n JOIN clue o USING (repo_id, environment, item_type, reason, value)
WHERE n.side = 'source' AND o.side = 'target'
QUALIFY count(*) OVER (PARTITION BY repo_id, environment, item_type, reason, value) = 1
