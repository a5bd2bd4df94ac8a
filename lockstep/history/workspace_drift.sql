-- The change that each production item's content came from (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
), target AS (
    SELECT d.repo_id, d.environment, i.*
    FROM deployment d JOIN workspace_items i USING (workspace_id)
    WHERE list_contains(d.item_types_in_scope, i.item_type)
), change AS (
    SELECT DISTINCT *, branch IS NOT DISTINCT FROM 'main' AS on_main FROM item_changes
), best_match AS (
    SELECT t.repo_id, t.item_id, t.item_type, t.item_name, c.on_main, c.changed_at, c.change_id
    FROM target t
    LEFT JOIN change c ON c.repo_id = t.repo_id AND c.item_type = t.item_type AND c.item_name = t.item_name
                      AND NOT c.is_delete AND c.definition IS NOT DISTINCT FROM t.definition
    WHERE t.item_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY t.repo_id, t.item_id ORDER BY c.on_main DESC, c.changed_at DESC, c.change_id DESC) = 1
), counted AS (
    SELECT m.*, count(c.change_id) AS n_changes,
           count(*) FILTER (c.on_main AND (c.changed_at, c.change_id) > (m.changed_at, m.change_id)) AS n_later
    FROM best_match m LEFT JOIN change c USING (repo_id, item_type, item_name)
    GROUP BY ALL
)
SELECT repo_id, item_id, item_type, item_name,
       CASE WHEN on_main AND n_later = 0 THEN 'current' WHEN on_main THEN 'behind'
            WHEN change_id IS NOT NULL THEN 'unmerged' WHEN n_changes > 0 THEN 'edited' ELSE 'untracked' END AS origin,
       change_id, CASE WHEN on_main THEN n_later END AS n_behind
FROM counted
