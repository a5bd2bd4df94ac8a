-- Status, action counts and message of every deployment (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE workspace_id IN (SELECT workspace_id FROM deploy_settings GROUP BY 1 HAVING count(*) = 1)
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
), rejected AS (
    SELECT repo_id, environment, item_type, item_name FROM source
    GROUP BY repo_id, environment, item_type, item_name HAVING item_name IS NULL OR count(*) > 1
    UNION
    SELECT repo_id, environment, item_type, item_name FROM target
    GROUP BY repo_id, environment, item_type, item_name HAVING item_name IS NULL OR count(*) > 1
), plan AS (
    SELECT repo_id, environment, d.workspace_id, item_type, item_name, t.item_id,
           CASE WHEN s.item_type IS NULL THEN if(d.unpublish_skip IS FALSE, 'delete', 'keep')
                WHEN d.publish_skip THEN 'skip_publish'
                WHEN t.item_type IS NULL THEN 'create'
                WHEN s.definition IS NOT DISTINCT FROM t.definition
                 AND s.description IS NOT DISTINCT FROM t.description THEN 'unchanged'
                ELSE 'update' END AS action
    FROM source s
    FULL JOIN target t USING (repo_id, environment, item_type, item_name)
    JOIN deployment d USING (repo_id, environment)
    ANTI JOIN rejected USING (repo_id, environment)
), verdict AS (
    SELECT *, CASE WHEN workspace_id IS NULL THEN 'no workspace is set'
                   WHEN workspace_id NOT IN (SELECT workspace_id FROM deployment)
                        THEN 'other settings name the same workspace'
                   ELSE n_faulty || ' null or repeated key(s)' END AS refusal
    FROM deploy_settings
    LEFT JOIN (SELECT repo_id, environment, count(*) AS n_faulty FROM rejected GROUP BY ALL) USING (repo_id, environment)
)
SELECT repo_id, environment, v.workspace_id,
       CASE WHEN refusal IS NOT NULL THEN 'rejected'
            WHEN publish_skip AND unpublish_skip THEN 'skipped' ELSE 'completed' END AS status,
       count(*) FILTER (action = 'create') AS n_create,
       count(*) FILTER (action = 'update') AS n_update,
       count(*) FILTER (action = 'unchanged') AS n_unchanged,
       count(*) FILTER (action = 'skip_publish') AS n_skip_publish,
       count(*) FILTER (action = 'delete') AS n_delete,
       count(*) FILTER (action = 'keep') AS n_keep,
       CASE status WHEN 'rejected' THEN 'Nothing was written: ' || refusal
            WHEN 'skipped' THEN 'Publishing and unpublishing are both switched off'
            ELSE printf('%d created, %d updated, %d unchanged, %d not published, %d deleted, %d kept',
                        n_create, n_update, n_unchanged, n_skip_publish, n_delete, n_keep) END AS message
FROM verdict v LEFT JOIN plan USING (repo_id, environment)
GROUP BY repo_id, environment, v.workspace_id, refusal, publish_skip, unpublish_skip
