SELECT *,
    CASE
        WHEN status = 'RUNNING' THEN 0
        WHEN status IN ('FAILED', 'ERROR', 'TIMEOUT') THEN -1
        WHEN status IN ('STOPPING', 'STOPPED', 'SUCCEEDED') THEN 1
    END AS status_code
FROM run_status
