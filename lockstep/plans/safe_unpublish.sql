-- Orphans, and how directly an item that stays needs each (DuckDB)
WITH RECURSIVE deployment AS (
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
), orphan AS (
    SELECT DISTINCT repo_id, environment, workspace_id, item_type, item_name
    FROM target ANTI JOIN source USING (repo_id, environment, item_type, item_name)
    WHERE item_name IS NOT NULL
), entry AS (
    SELECT workspace_id, item_type, item_name, unnest(depends_on) AS needed FROM workspace_items
), reach AS (
    SELECT repo_id, environment, workspace_id, item_type, item_name, 0 AS hops, [[item_type, item_name]] AS visited
    FROM deployment JOIN workspace_items USING (workspace_id)
    ANTI JOIN orphan USING (repo_id, environment, item_type, item_name)
    UNION
    SELECT o.*, r.hops + 1, list_append(r.visited, [o.item_type, o.item_name])
    FROM reach r
    JOIN entry e USING (workspace_id, item_type, item_name)
    JOIN orphan o ON o.repo_id = r.repo_id AND o.environment = r.environment
                 AND o.item_type = e.needed.item_type AND o.item_name = e.needed.item_name
    WHERE NOT list_contains(r.visited, [o.item_type, o.item_name])
)
SELECT repo_id, environment, item_type, item_name, min(hops) IS NULL AS removable, min(hops) AS hops
FROM orphan LEFT JOIN reach USING (repo_id, environment, item_type, item_name)
GROUP BY ALL
