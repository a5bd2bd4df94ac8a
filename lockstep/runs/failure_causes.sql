-- Failed runs by cause (DuckDB)
WITH failure AS (
    SELECT *, len(lines) + 1 - list_position(list_reverse(lines), 'Traceback (most recent call last):') AS traceback,
           CASE WHEN traceback IS NOT NULL
                THEN [line FOR line IN lines[traceback + 1:] IF line[1] NOT IN ('', ' ', chr(9))][1] END AS exception,
           nullif([line[10:] FOR line IN lines IF starts_with(line, 'Message: ')][-1], '') AS message
    FROM (SELECT *, regexp_split_to_array(log_text, '\r?\n') AS lines FROM deploy_runs)
    WHERE NOT list_contains(lines, 'Deployment status: completed')
)
SELECT environment,
       CASE WHEN exception IS NOT NULL THEN 'exception' WHEN message IS NOT NULL THEN 'reported'
            ELSE 'unexplained' END AS kind,
       regexp_replace(coalesce(exception, message), '[0-9]+', '#', 'g') AS cause,
       count(*) AS n_runs, count(DISTINCT repo_id) AS n_repos, count(*) FILTER (exit_code = 0) AS n_silent,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at
FROM failure
GROUP BY ALL
