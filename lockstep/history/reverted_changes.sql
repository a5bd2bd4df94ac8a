-- Changes on main that the item's next change undid (DuckDB)
WITH change AS (
    SELECT DISTINCT repo_id, item_type, item_name, change_id, changed_at, is_delete,
           CASE WHEN is_delete THEN 'gone' ELSE coalesce('holds ' || definition, 'undefined') END AS state
    FROM item_changes
    WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
), effective AS (
    SELECT * FROM change
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at, change_id)
)
SELECT repo_id, item_type, item_name, change_id, changed_at, is_delete, lead(change_id) OVER item AS reverted_by,
       date_diff('microsecond', changed_at, lead(changed_at) OVER item) / 1e6 AS seconds_to_revert
FROM effective
WINDOW item AS (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at, change_id)
QUALIFY lag(state) OVER item = lead(state) OVER item AND lead(state) OVER item <> 'gone'
