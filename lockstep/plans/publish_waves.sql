-- Publishing waves. A path with as many steps as the repository has items has met a cycle (DuckDB)
WITH RECURSIVE item AS (
    SELECT DISTINCT repo_id, item_type, item_name FROM source_items
    WHERE item_type IS NOT NULL AND item_name IS NOT NULL
), entry AS (
    SELECT DISTINCT repo_id, item_type, item_name, needed.item_type AS needed_type, needed.item_name AS needed_name
    FROM (SELECT repo_id, item_type, item_name, unnest(depends_on) AS needed FROM source_items)
    SEMI JOIN item USING (repo_id, item_type, item_name)
    WHERE needed.item_type IS NOT NULL AND needed.item_name IS NOT NULL
), need AS (
    SELECT e.* FROM entry e
    JOIN item i ON i.repo_id = e.repo_id AND i.item_type = e.needed_type AND i.item_name = e.needed_name
), path AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS n_items, 0 AS steps FROM item
    UNION
    SELECT n.repo_id, n.item_type, n.item_name, p.n_items, p.steps + 1
    FROM path p
    JOIN need n ON n.repo_id = p.repo_id AND n.needed_type = p.item_type AND n.needed_name = p.item_name
    WHERE p.steps < p.n_items
)
SELECT repo_id, item_type, item_name, CASE WHEN steps < n_items THEN steps END AS wave,
       coalesce(n_needs, 0) AS n_needs, coalesce(n_entries, 0) - coalesce(n_needs, 0) AS n_missing
FROM (SELECT repo_id, item_type, item_name, n_items, max(steps) AS steps FROM path GROUP BY ALL)
LEFT JOIN (SELECT repo_id, item_type, item_name, count(*) AS n_needs FROM need GROUP BY ALL)
    USING (repo_id, item_type, item_name)
LEFT JOIN (SELECT repo_id, item_type, item_name, count(*) AS n_entries FROM entry GROUP BY ALL)
    USING (repo_id, item_type, item_name)
