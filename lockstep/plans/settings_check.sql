-- Problems in the settings (DuckDB)
SELECT repo_id, environment, 'no_workspace' AS problem FROM deploy_settings WHERE workspace_id IS NULL
UNION ALL
SELECT repo_id, environment, 'shared_workspace' FROM deploy_settings
WHERE workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT repo_id, environment, 'empty_scope' FROM deploy_settings WHERE coalesce(len(item_types_in_scope), 0) = 0
UNION ALL
SELECT DISTINCT repo_id, environment, 'bad_type'
FROM (SELECT repo_id, environment, unnest(item_types_in_scope) AS member FROM deploy_settings)
WHERE member IS NULL OR member NOT IN (SELECT item_type FROM item_types WHERE deployable)
UNION ALL
SELECT repo_id, environment, 'empty_directory' FROM deploy_settings d
WHERE NOT EXISTS (
    SELECT 1 FROM source_items i
    WHERE i.repo_id = d.repo_id
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
)
UNION ALL
SELECT repo_id, 'prod', 'no_settings'
FROM (SELECT repo_id FROM source_items UNION SELECT repo_id FROM deploy_settings)
WHERE repo_id NOT IN (SELECT repo_id FROM deploy_settings WHERE environment = 'prod')
