-- Items touched since the last successful production run (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
), last_success AS (
    SELECT repo_id, max(started_at) AS mark FROM deploy_runs
    WHERE environment = 'prod' AND coalesce(regexp_matches(log_text, '(^|\n)Deployment status: completed(\r?\n|$)'), false)
    GROUP BY repo_id
), latest AS (
    SELECT *, count(*) FILTER (mark IS NULL OR received_at > mark)
              OVER (PARTITION BY repo_id, item_type, item_name) AS n_pending
    FROM (SELECT DISTINCT * FROM item_changes) LEFT JOIN last_success USING (repo_id)
    WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, item_type, item_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT repo_id, item_type, item_name,
       CASE WHEN is_delete THEN if(unpublish_skip IS FALSE, 'delete', 'keep')
            WHEN publish_skip THEN 'skip_publish' ELSE 'publish' END AS action,
       change_id, n_pending
FROM latest i JOIN deployment d USING (repo_id)
WHERE n_pending > 0
  AND list_contains(d.item_types_in_scope, i.item_type)
  AND (coalesce(d.repository_directory, '.') = '.'
       OR i.folder = d.repository_directory OR starts_with(i.folder, d.repository_directory || '/'))
