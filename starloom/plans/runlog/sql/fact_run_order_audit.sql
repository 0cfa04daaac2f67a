WITH needs AS (
    SELECT job_nm, run_id, min(start_ts) AS start_ts,
        unnest(['ou_dim', 'ccy_dim', 'pd_dim', 'cst_dim']) AS needs
    FROM run_status
    WHERE job_nm = split_part(job_nm, '.', 1) || '.bal_fct'
    GROUP BY job_nm, run_id
)
SELECT
    n.job_nm, n.run_id, n.start_ts, n.needs,
    first(status ORDER BY seen_ts DESC, seq DESC) AS last_status,
    max(seen_ts) AS last_seen_ts
FROM needs n
LEFT JOIN run_status o
    ON o.job_nm = split_part(n.job_nm, '.', 1) || '.' || n.needs
    AND seen_ts BETWEEN n.start_ts - INTERVAL 12 HOUR AND n.start_ts
GROUP BY ALL
HAVING count(*) FILTER (status = 'SUCCEEDED') = 0
