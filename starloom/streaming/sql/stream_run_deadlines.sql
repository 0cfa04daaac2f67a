WITH launches AS (
    SELECT job_nm, run_id, min(start_ts) AS start_ts, min(start_ts) + INTERVAL 15 MINUTE AS deadline
    FROM run_status WHERE obs_tp = 'LAUNCH' GROUP BY ALL
),
finishes AS (SELECT * FROM (${coded_observations}) WHERE obs_tp = 'POLL' AND status_code <> 0)
SELECT
    l.job_nm, l.run_id, l.start_ts,
    min(seen_ts) AS finished_ts,
    CASE
        WHEN min(seen_ts) IS NOT NULL THEN 'on_time'
        WHEN deadline < (SELECT max(seen_ts) FROM run_status) THEN 'overdue'
        ELSE 'pending'
    END AS state
FROM launches l
LEFT JOIN finishes f
    ON f.job_nm = l.job_nm AND f.run_id = l.run_id AND seen_ts BETWEEN l.start_ts AND deadline
GROUP BY l.job_nm, l.run_id, l.start_ts, deadline
