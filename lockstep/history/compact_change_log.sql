-- Recent changes, and each item's last older one (DuckDB)
WITH change AS (
    SELECT DISTINCT *, changed_at < (SELECT max(changed_at) - INTERVAL 30 DAY FROM item_changes) AS is_old
    FROM item_changes
)
SELECT change_id, repo_id, branch, item_type, item_name, is_delete, changed_at,
       if(is_old, count(*) OVER alike, 1) AS n_folded
FROM change
WINDOW alike AS (PARTITION BY repo_id, branch, item_type, item_name, is_old)
QUALIFY NOT is_old OR row_number() OVER (alike ORDER BY changed_at DESC, change_id DESC) = 1
