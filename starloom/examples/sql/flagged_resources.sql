SELECT
    rsc_id, snap_dt, min(rsc_code) AS rsc_code,
    CASE WHEN snap_dt = min(snap_dt) OVER (PARTITION BY rsc_id) THEN 'I' ELSE 'U' END AS rec_ind
FROM (${resource_rows})
WHERE rsc_id IS NOT NULL
GROUP BY rsc_id, snap_dt
HAVING count(DISTINCT [rsc_code]) = 1
