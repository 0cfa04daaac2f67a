SELECT
    job_nm, run_id,
    min(start_ts) AS start_ts,
    max(seen_ts) AS last_seen_ts,
    min(seen_ts) FILTER (status_code <> 0) AS end_ts,
    first(status ORDER BY seen_ts, seq) FILTER (status_code <> 0) AS outcome
FROM (${coded_observations})
GROUP BY job_nm, run_id
