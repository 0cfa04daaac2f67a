SELECT
    rsc_id, snap_dt, rsc_code,
    lag(rsc_code) OVER (PARTITION BY rsc_id ORDER BY snap_dt) AS former_code
FROM (${flagged_resources})
QUALIFY rec_ind = 'I' OR rsc_code IS DISTINCT FROM former_code
