WITH arrivals AS (SELECT DISTINCT * FROM ip WHERE ip_id IS NOT NULL),
changes AS (
    SELECT * FROM arrivals
    QUALIFY [ip_nm] IS DISTINCT FROM
        lag([ip_nm]) OVER (PARTITION BY ip_id ORDER BY snap_dt, ld_ts, ip_nm NULLS FIRST)
)
SELECT
    ip_id,
    (row_number() OVER timeline)::INT AS version_no,
    ip_nm,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER timeline AS end_dt
FROM changes
WINDOW timeline AS (PARTITION BY ip_id ORDER BY snap_dt, ld_ts, ip_nm NULLS FIRST)
