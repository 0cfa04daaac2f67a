WITH delivered AS (
    SELECT DISTINCT ri_id AS rsc_id, unq_id_in_src_stm AS rsc_code, snap_dt
    FROM ri
),
accepted AS (
    SELECT * FROM delivered
    WHERE rsc_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY rsc_id, snap_dt) = 1
),
changed AS (
    SELECT *, [rsc_code] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY rsc_id ORDER BY snap_dt)
)
SELECT
    rsc_id, rsc_code,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY rsc_id ORDER BY snap_dt) AS end_dt
FROM changed
