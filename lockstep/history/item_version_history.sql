-- Every item's versions on main (DuckDB)
WITH remaining AS (
    SELECT * FROM (SELECT DISTINCT * FROM item_changes)
    WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
    WINDOW earlier AS (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at, change_id)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER earlier OR definition IS DISTINCT FROM lag(definition) OVER earlier
)
SELECT repo_id, item_type, item_name, count(*) FILTER (NOT is_delete) OVER item AS version, change_id,
       changed_at AS valid_from, lead(changed_at) OVER item AS valid_to,
       lead(if(is_delete, 'delete', 'update')) OVER item AS ended_by
FROM remaining
WINDOW item AS (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at, change_id)
QUALIFY NOT is_delete
