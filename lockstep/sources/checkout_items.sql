-- Item folders with a digest over their files (DuckDB)
WITH segment AS (
    SELECT *, string_split(path, '/') AS parts, unnest(range(1, len(parts))) AS depth FROM repo_files
), item_file AS (
    SELECT repo_id, item_type, content, modified_at,
           left(parts[depth], -length(item_type) - 1) AS item_name,
           array_to_string(parts[:depth], '/') AS item_path,
           array_to_string(parts[depth + 1:], '/') AS file_path
    FROM segment JOIN item_types ON ends_with(parts[depth], '.' || item_type) AND parts[depth] <> '.' || item_type
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY depth) = 1
)
SELECT repo_id, item_path, item_type, item_name, count(*) AS n_files, count(*) - count(content) AS n_unreadable,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes, max(modified_at) AS modified_at,
       sha256(string_agg(concat(file_path, ':', sha256(content), chr(10)), '' ORDER BY encode(file_path))) AS digest
FROM item_file
GROUP BY ALL
