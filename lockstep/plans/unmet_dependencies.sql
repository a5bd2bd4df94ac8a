WITH offer AS (
    SELECT s.*, i.item_type, i.item_name, i.depends_on,
           coalesce(repository_directory, '.') = '.'
               OR coalesce(starts_with(folder || '/', repository_directory || '/'), false) AS in_directory
    FROM deploy_settings s JOIN source_items i USING (repo_id)
    WHERE workspace_id IS NOT NULL AND publish_skip IS NOT TRUE
), need AS (
    SELECT DISTINCT repo_id, environment, workspace_id, unpublish_skip, o.item_type, o.item_name,
           entry.item_type AS needed_type, entry.item_name AS needed_name,
           list_contains(item_types_in_scope, entry.item_type) IS TRUE AS in_scope
    FROM offer o, unnest(depends_on) AS entries(entry)
    WHERE in_directory AND list_contains(item_types_in_scope, o.item_type) AND o.item_name IS NOT NULL
      AND entry.item_type IS NOT NULL AND entry.item_name IS NOT NULL
), judged AS (
    SELECT n.*,
           (SELECT bool_or(in_directory) FROM offer o
            WHERE o.repo_id = n.repo_id AND o.environment = n.environment
              AND o.item_type = n.needed_type AND o.item_name = n.needed_name) AS in_directory,
           EXISTS (FROM workspace_items w
                   WHERE w.workspace_id = n.workspace_id
                     AND w.item_type = n.needed_type AND w.item_name = n.needed_name) AS listed
    FROM need n
)
SELECT repo_id, environment, item_type, item_name, needed_type, needed_name,
       CASE WHEN listed THEN 'unpublished'
            WHEN in_directory IS NULL THEN 'not_in_repository'
            WHEN NOT in_scope THEN 'out_of_scope'
            ELSE 'outside_directory' END AS reason
FROM judged
WHERE NOT (in_scope AND in_directory IS TRUE) AND (NOT listed OR (in_scope AND unpublish_skip IS FALSE))
