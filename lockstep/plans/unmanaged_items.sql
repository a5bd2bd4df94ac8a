-- Deployed content that no settings cover (DuckDB)
SELECT workspace_id, item_type,
       CASE WHEN workspace_id IN (SELECT workspace_id FROM deploy_settings)
            THEN 'out_of_scope' ELSE 'unknown_workspace' END AS reason,
       count(*) AS n_items, coalesce(sum(strlen(definition)), 0)::BIGINT AS n_bytes,
       max(modified_at) AS last_modified_at
FROM (SELECT DISTINCT * FROM workspace_items) i
WHERE NOT EXISTS (
    SELECT 1 FROM deploy_settings d
    WHERE d.workspace_id = i.workspace_id AND list_contains(d.item_types_in_scope, i.item_type)
)
GROUP BY workspace_id, item_type
