-- Deployments in which more than half of the deployed items are orphans (DuckDB)
WITH deployment AS (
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
)
SELECT repo_id, environment, workspace_id, count(s.item_name) AS n_source, count(t.item_name) AS n_deployed,
       count(*) - n_source AS n_orphans, n_orphans / n_deployed AS orphan_share, unpublish_skip IS FALSE AS armed
FROM (SELECT DISTINCT repo_id, environment, item_type, item_name FROM source WHERE item_name IS NOT NULL) s
FULL JOIN (SELECT DISTINCT repo_id, environment, item_type, item_name FROM target WHERE item_name IS NOT NULL) t
    USING (repo_id, environment, item_type, item_name)
JOIN deployment USING (repo_id, environment)
GROUP BY repo_id, environment, workspace_id, unpublish_skip
HAVING 2 * n_orphans > n_deployed
