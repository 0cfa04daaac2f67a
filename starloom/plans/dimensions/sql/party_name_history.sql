WITH delivered AS (
    SELECT DISTINCT ip_id, ip_nm, snap_dt
    FROM ip
),
accepted AS (
    SELECT * FROM delivered
    WHERE ip_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ip_id, snap_dt) = 1
),
changed AS (
    SELECT *, [ip_nm] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ip_id ORDER BY snap_dt)
)
SELECT
    ip_id, ip_nm,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY ip_id ORDER BY snap_dt) AS end_dt
FROM changed
