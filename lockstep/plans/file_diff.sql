-- Files that differ between each checkout and its production workspace (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
      AND workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
), segment AS (
    SELECT *, string_split(path, '/') AS parts, unnest(range(1, len(parts))) AS depth FROM repo_files
), item_file AS (
    SELECT repo_id, item_type, content,
           left(parts[depth], -length(item_type) - 1) AS item_name,
           array_to_string(parts[:depth], '/') AS item_path,
           array_to_string(parts[depth + 1:], '/') AS file_path
    FROM segment JOIN item_types ON ends_with(parts[depth], '.' || item_type) AND parts[depth] <> '.' || item_type
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY depth) = 1
), source AS (
    SELECT repo_id, item_type, item_name, file_path, count(*) AS n_folders, first(content) AS content
    FROM item_file JOIN deployment USING (repo_id)
    WHERE list_contains(item_types_in_scope, item_type)
      AND (coalesce(repository_directory, '.') = '.' OR starts_with(item_path, repository_directory || '/'))
    GROUP BY ALL
), target AS (
    SELECT repo_id, item_type, item_name, file_path, true AS deployed, content
    FROM workspace_files JOIN deployment USING (workspace_id)
    WHERE list_contains(item_types_in_scope, item_type)
)
SELECT repo_id, item_type, item_name, file_path,
       CASE WHEN n_folders > 1 THEN 'ambiguous'
            WHEN n_folders IS NULL THEN 'removed'
            WHEN deployed IS NULL THEN 'added'
            WHEN s.content IS DISTINCT FROM t.content THEN 'changed' END AS difference,
       CASE WHEN n_folders = 1 THEN octet_length(s.content) END AS source_bytes,
       octet_length(t.content) AS target_bytes
FROM source s FULL JOIN target t USING (repo_id, item_type, item_name, file_path)
WHERE difference IS NOT NULL
