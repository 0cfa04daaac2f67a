WITH batch_runs AS (
    SELECT batch_id, min(start_ts) AS start_ts,
        min(seen_ts) FILTER (status_code <> 0) AS end_ts,
        first(status_code ORDER BY seen_ts, seq) FILTER (status_code <> 0) AS outcome
    FROM (${coded_observations})
    GROUP BY batch_id, job_nm, run_id
)
SELECT
    batch_id,
    count(*) AS runs,
    count(end_ts) AS finished_runs,
    count(*) FILTER (outcome = -1) AS failed_runs,
    min(start_ts) AS started_ts,
    CASE WHEN finished_runs = runs THEN max(end_ts) END AS completed_ts
FROM batch_runs
GROUP BY batch_id
