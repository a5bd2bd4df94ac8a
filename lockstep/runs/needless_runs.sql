WITH change AS (
    SELECT repo_id, push_id,
           list_contains(item_types_in_scope, item_type)
               AND (coalesce(repository_directory, '.') = '.' OR starts_with(folder || '/', repository_directory || '/'))
               AND CASE WHEN is_delete THEN unpublish_skip IS FALSE ELSE publish_skip IS NOT TRUE END AS applies
    FROM item_changes JOIN deploy_settings USING (repo_id)
    WHERE environment = 'prod' AND branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
), run AS (
    SELECT repo_id, environment,
           CASE WHEN finished_at > started_at THEN epoch_us(finished_at) - epoch_us(started_at) ELSE 0 END AS micros,
           NOT EXISTS (FROM change c WHERE c.repo_id = r.repo_id AND c.push_id = r.push_id AND applies) AS needless
    FROM deploy_runs r SEMI JOIN change USING (repo_id, push_id)
    WHERE environment = 'prod'
)
SELECT repo_id, environment, count(*) AS n_runs, count(*) FILTER (needless) AS n_needless,
       (sum(micros) FILTER (needless) / 1e6)::double AS needless_seconds
FROM run GROUP BY repo_id, environment HAVING n_needless > 0
