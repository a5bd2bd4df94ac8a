-- The latest change of each item on main (DuckDB)
SELECT repo_id, item_type, item_name, change_id, changed_at, is_delete, definition
FROM item_changes
WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at DESC, change_id DESC) = 1
