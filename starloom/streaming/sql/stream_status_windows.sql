WITH seen AS (SELECT DISTINCT job_nm, run_id, seen_ts, status FROM run_status),
windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, seen_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM seen
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS observations,
    count(DISTINCT (job_nm, run_id)) FILTER (status = 'RUNNING') AS running_runs,
    count(DISTINCT (job_nm, run_id)) FILTER (status IN ('FAILED', 'ERROR', 'TIMEOUT'))
        AS failed_runs
FROM windowed
GROUP BY window_start
