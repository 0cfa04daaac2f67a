WITH decided AS (
    SELECT *,
        count(*) FILTER (outcome = 'SUCCEEDED')
            OVER (PARTITION BY job_nm ORDER BY start_ts, run_id) AS successes
    FROM (${run_outcomes})
    WHERE outcome IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT')
)
SELECT
    f.job_nm,
    first(f.run_id ORDER BY f.start_ts, f.run_id) AS first_run_id,
    first(f.end_ts ORDER BY f.start_ts, f.run_id) AS failed_ts,
    count(*) AS failures,
    s.run_id AS recovery_run_id,
    s.end_ts AS recovered_ts
FROM decided f
LEFT JOIN decided s
    ON s.job_nm = f.job_nm AND s.successes = f.successes + 1 AND s.outcome = 'SUCCEEDED'
WHERE f.outcome <> 'SUCCEEDED'
GROUP BY f.job_nm, f.successes, s.run_id, s.end_ts
