-- How many runs each agent had at once, and for how long (DuckDB)
WITH run AS (
    SELECT * FROM deploy_runs WHERE finished_at > started_at AND agent IS NOT NULL
), stretch AS (
    SELECT *, epoch_us(lead(moment) OVER (PARTITION BY agent ORDER BY moment)) - epoch_us(moment) AS micros
    FROM (SELECT agent, started_at AS moment FROM run UNION SELECT agent, finished_at FROM run)
), load AS (
    SELECT agent, moment, micros, count(*) AS n_running
    FROM stretch JOIN run USING (agent)
    WHERE started_at <= moment AND moment < finished_at
    GROUP BY ALL
)
SELECT agent, (SELECT count(*) FROM run WHERE run.agent = load.agent) AS n_runs, max(n_running) AS peak_runs,
       sum(micros) / 1e6 AS busy_seconds, sum(if(n_running > 1, micros, 0)) / 1e6 AS crowded_seconds
FROM load
GROUP BY agent
