-- Source items with the effective settings of prod and test (DuckDB)
SELECT repo_id, environment, item_type, item_name, workspace_id,
       coalesce(repository_directory, '.') AS repository_directory,
       coalesce(item_types_in_scope, []) AS item_types_in_scope,
       coalesce(publish_skip, false) AS publish_skip,
       coalesce(unpublish_skip, true) AS unpublish_skip
FROM source_items JOIN deploy_settings USING (repo_id)
WHERE environment IN ('prod', 'test')
