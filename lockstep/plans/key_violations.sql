-- Null and repeated item keys (DuckDB)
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
)
SELECT repo_id, environment, side, item_type, item_name, if(item_name IS NULL, 'null_name', 'repeated') AS problem,
       count(*) AS n_rows, count(DISTINCT [description, definition]) AS n_variants
FROM side
GROUP BY ALL
HAVING item_name IS NULL OR count(*) > 1
