WITH timed AS (
    SELECT *,
        CASE WHEN outcome = 'SUCCEEDED' THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END AS s
    FROM (${run_outcomes})
)
SELECT
    job_nm,
    count(*) AS runs,
    count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded,
    count(*) FILTER (outcome IN ('FAILED', 'ERROR', 'TIMEOUT')) AS failed,
    count(*) FILTER (outcome IN ('STOPPING', 'STOPPED')) AS stopped,
    count(*) FILTER (outcome IS NULL) AS unfinished,
    quantile_cont(s, 0.5) AS median_s,
    quantile_cont(s, 0.95) AS p95_s,
    max(s) AS max_s
FROM timed
GROUP BY job_nm
