WITH latest AS (
    SELECT * FROM (${coded_observations})
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, job_nm, run_id ORDER BY seen_ts DESC, seq DESC
    ) = 1
)
SELECT
    batch_id,
    count(*) AS runs,
    count(*) FILTER (status_code <> 0) AS finished_runs,
    count(*) FILTER (status_code = -1) AS failed_runs,
    (finished_runs = runs)::INT AS done
FROM latest
GROUP BY batch_id
