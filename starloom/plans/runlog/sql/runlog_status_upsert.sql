WITH logged AS (
    SELECT * FROM (${coded_observations})
    WHERE obs_tp = 'LAUNCH' OR (obs_tp = 'POLL' AND status_code IS NOT NULL)
)
SELECT
    job_nm, etl_dt, run_id,
    CASE obs_tp WHEN 'LAUNCH' THEN 0 ELSE status_code END AS status_code,
    etl_dt AS log_dt, start_ts,
    CASE obs_tp WHEN 'LAUNCH' THEN start_ts ELSE seen_ts END AS end_ts,
    status
FROM logged o
WHERE NOT EXISTS (
    SELECT 1 FROM logged later
    WHERE later.obs_tp = 'POLL' AND later.job_nm = o.job_nm AND later.etl_dt = o.etl_dt
        AND (later.seen_ts, later.seq) > (o.seen_ts, o.seq)
)
