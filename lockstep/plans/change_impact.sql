-- Items that are changed or reach a changed item (DuckDB)
WITH RECURSIVE deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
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
), item AS (
    SELECT DISTINCT repo_id, item_type, item_name FROM source_items
    WHERE item_type IS NOT NULL AND item_name IS NOT NULL
), entry AS (
    SELECT DISTINCT repo_id, item_type, item_name, needed.item_type AS needed_type, needed.item_name AS needed_name
    FROM (SELECT repo_id, item_type, item_name, unnest(depends_on) AS needed FROM source_items)
    SEMI JOIN item USING (repo_id, item_type, item_name)
    WHERE needed.item_type IS NOT NULL AND needed.item_name IS NOT NULL
), reach AS (
    SELECT repo_id, item_type, item_name, 0 AS hops, item_type AS cause_type, item_name AS cause_name,
           [[item_type, item_name]] AS visited
    FROM source s
    WHERE item_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM target t
        WHERE t.repo_id = s.repo_id AND t.item_type = s.item_type AND t.item_name = s.item_name
          AND t.definition IS NOT DISTINCT FROM s.definition
    )
    UNION
    SELECT e.repo_id, e.item_type, e.item_name, r.hops + 1, r.cause_type, r.cause_name,
           list_append(r.visited, [e.item_type, e.item_name])
    FROM reach r
    JOIN entry e ON e.repo_id = r.repo_id AND e.needed_type = r.item_type AND e.needed_name = r.item_name
    WHERE NOT list_contains(r.visited, [e.item_type, e.item_name])
)
SELECT repo_id, item_type, item_name, hops, cause_type, cause_name
FROM reach
QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY hops, cause_type, cause_name) = 1
