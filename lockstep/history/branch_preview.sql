-- What merging each branch would do (DuckDB)
WITH change AS (
    SELECT *, dense_rank() OVER (ORDER BY changed_at, change_id) AS place FROM item_changes
    WHERE branch IS NOT NULL AND item_name IS NOT NULL AND item_type IN ('Report', 'SemanticModel')
), tip AS (
    SELECT *, min(place) OVER item AS first_place FROM change
    WINDOW item AS (PARTITION BY repo_id, branch, item_type, item_name)
    QUALIFY row_number() OVER (item ORDER BY place DESC) = 1
), merged AS (
    SELECT repo_id, b.branch, m.place > b.first_place AS main_moved_on,
           CASE WHEN NOT b.is_delete AND m.is_delete IS NOT FALSE THEN 'create'
                WHEN b.is_delete AND NOT m.is_delete THEN 'delete'
                WHEN NOT b.is_delete AND b.definition IS DISTINCT FROM m.definition THEN 'update'
                ELSE 'same' END AS effect
    FROM tip b LEFT JOIN (FROM tip WHERE branch = 'main') m USING (repo_id, item_type, item_name)
    WHERE b.branch <> 'main'
)
SELECT repo_id, branch,
       count(*) FILTER (effect = 'create') AS n_create, count(*) FILTER (effect = 'update') AS n_update,
       count(*) FILTER (effect = 'delete') AS n_delete, count(*) FILTER (effect = 'same') AS n_same,
       count(*) FILTER (effect <> 'same' AND main_moved_on) AS n_conflicts
FROM merged
GROUP BY ALL
