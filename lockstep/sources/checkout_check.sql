-- Misnamed, nested and repeated item folders, and those with unreadable files (DuckDB)
WITH segment AS (
    SELECT *, string_split(path, '/') AS parts, unnest(range(1, len(parts))) AS depth FROM repo_files
), lookalike AS (
    SELECT repo_id, path, content, depth, parts[depth] AS own_name, array_to_string(parts[:depth], '/') AS folder,
           CASE WHEN own_name = '.' || item_type THEN 'nameless'
                WHEN length(own_name) = length(item_type) + 1 THEN NULL
                WHEN ends_with(own_name, '.' || item_type) THEN 'item'
                ELSE 'miscased' END AS kind
    FROM segment JOIN item_types ON ends_with(lower(parts[depth]), '.' || lower(item_type))
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id, path, kind ORDER BY depth) AS place,
           bool_or(kind = 'item') OVER (PARTITION BY repo_id, path) AS in_item
    FROM lookalike
), finding AS (
    SELECT repo_id, folder, kind AS problem FROM placed WHERE kind <> 'item' AND place = 1 AND NOT in_item
    UNION ALL
    SELECT repo_id, folder, 'nested' FROM placed WHERE kind = 'item' AND place = 2
    UNION ALL
    SELECT repo_id, folder, 'unreadable' FROM placed WHERE kind = 'item' AND place = 1 AND content IS NULL
    UNION ALL
    SELECT repo_id, folder, 'repeated' FROM placed WHERE kind = 'item' AND place = 1
    QUALIFY count(DISTINCT folder) OVER (PARTITION BY repo_id, own_name) > 1
)
SELECT repo_id, folder, problem, count(*) AS n_files FROM finding GROUP BY ALL
