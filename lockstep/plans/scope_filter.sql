-- Source rows that a production run may touch (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
), source AS (
    SELECT d.environment, i.*
    FROM deployment d JOIN source_items i USING (repo_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
      AND (coalesce(d.repository_directory, '.') = '.'
           OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
)
SELECT repo_id, item_type, item_name, folder, modified_at FROM source
