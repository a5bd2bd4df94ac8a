-- Responses by kind, per hour and phase (DuckDB)
SELECT date_trunc('hour', responded_at) AS hour_start, phase, count(*) AS n_responses,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       n_responses - n_ok - n_throttled - n_timeouts AS n_errors,
       (n_responses - n_ok) / n_responses AS failure_share
FROM (SELECT DISTINCT * FROM service_responses)
GROUP BY hour_start, phase
