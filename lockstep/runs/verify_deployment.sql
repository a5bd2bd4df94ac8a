-- Confirmations that the listing contradicts (DuckDB)
WITH confirmation AS (
    SELECT * FROM service_responses JOIN deploy_runs USING (run_id) JOIN deploy_settings USING (repo_id, environment)
    WHERE http_status BETWEEN 200 AND 299 AND phase IN ('publish', 'unpublish') AND workspace_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, item_type, item_name ORDER BY responded_at DESC, response_id DESC) = 1
)
SELECT workspace_id, item_type, item_name, if(phase = 'publish', 'missing', 'still_there') AS problem, run_id,
       responded_at AS confirmed_at
FROM confirmation c
WHERE (phase = 'unpublish') = EXISTS (
    SELECT 1 FROM workspace_items i
    WHERE i.workspace_id = c.workspace_id AND i.item_type = c.item_type AND i.item_name = c.item_name
)
