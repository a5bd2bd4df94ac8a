-- Pending production updates in lines (DuckDB)
WITH deployment AS (
    SELECT * FROM deploy_settings
    WHERE environment = 'prod'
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
), pair AS (
    SELECT repo_id, item_type, item_name,
           regexp_extract_all(coalesce(s.definition, ''), '[^\n]*[^ \t\r\n]') AS new,
           regexp_extract_all(coalesce(t.definition, ''), '[^\n]*[^ \t\r\n]') AS old
    FROM (FROM source QUALIFY count(*) OVER (PARTITION BY repo_id, item_type, item_name) = 1) s
    JOIN (FROM target QUALIFY count(*) OVER (PARTITION BY repo_id, item_type, item_name) = 1) t
    USING (repo_id, item_type, item_name)
    WHERE s.definition IS DISTINCT FROM t.definition
)
SELECT repo_id, item_type, item_name,
       coalesce(list_sum([least(len([1 FOR n IN new IF n = line]), len([1 FOR o IN old IF o = line]))
                          FOR line IN list_distinct(new)]), 0)::BIGINT AS n_common,
       len(new) - n_common AS n_added, len(old) - n_common AS n_removed, new = old AS cosmetic
FROM pair
