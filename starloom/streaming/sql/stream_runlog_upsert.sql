SELECT job_nm, etl_dt, run_id, status_code, etl_dt AS log_dt, start_ts, seen_ts AS end_ts, status
FROM (${coded_observations})
WHERE obs_tp = 'POLL' AND status_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_nm, etl_dt ORDER BY seen_ts DESC, seq DESC) = 1
