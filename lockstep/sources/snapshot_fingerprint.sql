-- Length and digest of every definition (DuckDB)
SELECT repo_id, item_type, item_name, strlen(definition) AS n_bytes, sha256(definition) AS digest
FROM source_items
