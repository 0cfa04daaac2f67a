SELECT
    job_nm, etl_dt, run_id, 0 AS status_code, etl_dt AS log_dt, start_ts, start_ts AS end_ts, status
FROM run_status
WHERE obs_tp = 'LAUNCH'
