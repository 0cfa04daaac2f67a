WITH closed AS (
    SELECT *, end_dt = (SELECT max(snap_dt) FROM ri) AS hit FROM (${closed_resource_versions})
)
SELECT rsc_id, rsc_code, eff_dt, CASE WHEN hit THEN DATE '9999-12-31' ELSE end_dt END AS end_dt
FROM closed
QUALIFY bool_or(hit) OVER (PARTITION BY rsc_id)
