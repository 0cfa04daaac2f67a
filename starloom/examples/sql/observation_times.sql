SELECT
    job_nm, etl_dt,
    strftime(min(seen_ts), '%Y-%m-%d %H:%M:%S') AS first_seen,
    strftime(max(seen_ts), '%Y-%m-%d %H:%M:%S') AS last_seen
FROM run_status
GROUP BY job_nm, etl_dt
