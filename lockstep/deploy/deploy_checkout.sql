-- The action and size of every item after deploying the checkouts (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
      AND workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
), segment AS (
    SELECT *, string_split(path, '/') AS parts, unnest(range(1, len(parts))) AS depth FROM repo_files
), item_file AS (
    SELECT repo_id, item_type, content, modified_at,
           left(parts[depth], -length(item_type) - 1) AS item_name,
           array_to_string(parts[:depth], '/') AS item_path,
           array_to_string(parts[depth + 1:], '/') AS file_path
    FROM segment JOIN item_types ON ends_with(parts[depth], '.' || item_type) AND parts[depth] <> '.' || item_type
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY depth) = 1
), source AS (
    SELECT repo_id, item_type, item_name, item_path, list({file_path: file_path, content: content} ORDER BY file_path) AS held
    FROM item_file JOIN deployment USING (repo_id)
    WHERE list_contains(item_types_in_scope, item_type)
      AND (coalesce(repository_directory, '.') = '.' OR starts_with(item_path, repository_directory || '/'))
    GROUP BY ALL
), target AS (
    SELECT repo_id, item_type, item_name, list({file_path: file_path, content: content} ORDER BY file_path) AS held
    FROM workspace_files JOIN deployment USING (workspace_id)
    WHERE list_contains(item_types_in_scope, item_type)
    GROUP BY ALL
), rejected AS (
    SELECT DISTINCT repo_id, true AS is_rejected FROM source GROUP BY repo_id, item_type, item_name HAVING count(*) > 1
), plan AS (
    SELECT DISTINCT repo_id, workspace_id, item_type, item_name,
           CASE WHEN is_rejected THEN 'rejected'
                WHEN s.held IS NULL THEN if(unpublish_skip IS FALSE, 'delete', 'keep')
                WHEN publish_skip THEN 'skip_publish'
                WHEN t.held IS NULL THEN 'create'
                WHEN s.held IS NOT DISTINCT FROM t.held THEN 'unchanged'
                ELSE 'update' END AS action,
           CASE WHEN action IN ('create', 'update') THEN s.held WHEN action <> 'delete' THEN t.held END AS files
    FROM source s FULL JOIN target t USING (repo_id, item_type, item_name) JOIN deployment USING (repo_id)
    LEFT JOIN rejected USING (repo_id)
)
SELECT repo_id, workspace_id, item_type, item_name, action,
       coalesce(len(files), 0) AS n_files,
       coalesce(list_sum([octet_length(file.content) FOR file IN files]), 0)::BIGINT AS n_bytes
FROM plan
