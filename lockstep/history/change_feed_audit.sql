-- Items on which the change log and the snapshot disagree (DuckDB)
WITH latest AS (
    SELECT * FROM item_changes
    WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at DESC, change_id DESC) = 1
), snapshot AS (
    SELECT repo_id, item_type, item_name, list(definition) AS definitions FROM source_items
    WHERE item_type IS NOT NULL AND item_name IS NOT NULL
    GROUP BY ALL
)
SELECT repo_id, item_type, item_name,
       CASE WHEN definitions IS NULL THEN CASE WHEN NOT is_delete THEN 'missing_in_snapshot' END
            WHEN change_id IS NULL THEN 'missing_in_feed'
            WHEN is_delete THEN 'deleted_in_feed'
            WHEN NOT list_bool_or([held IS NOT DISTINCT FROM definition FOR held IN definitions])
                 THEN 'definition_differs' END AS problem,
       change_id
FROM latest FULL JOIN snapshot USING (repo_id, item_type, item_name)
WHERE problem IS NOT NULL
