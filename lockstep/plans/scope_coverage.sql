-- Source rows by the first setting that leaves them out (DuckDB)
WITH pair AS (
    SELECT d.environment, i.item_type,
           CASE WHEN (coalesce(d.repository_directory, '.') = '.'
                      OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
                     IS NOT TRUE THEN 'directory'
                WHEN list_contains(d.item_types_in_scope, i.item_type) IS NOT TRUE THEN 'scope'
                WHEN d.publish_skip THEN 'off'
                ELSE 'covered' END AS verdict
    FROM source_items i JOIN deploy_settings d USING (repo_id)
)
SELECT environment, item_type, grouping(item_type) = 1 AS is_total,
       count(*) FILTER (verdict = 'directory') AS n_outside_directory,
       count(*) FILTER (verdict = 'scope') AS n_outside_scope,
       count(*) FILTER (verdict = 'off') AS n_publish_off,
       count(*) FILTER (verdict = 'covered') AS n_covered,
       n_covered / count(*) AS covered_share
FROM pair
GROUP BY GROUPING SETS ((environment, item_type), (environment))
