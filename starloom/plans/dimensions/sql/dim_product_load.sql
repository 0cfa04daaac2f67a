WITH delivered AS (
    SELECT DISTINCT pd_id, unq_id_in_src_stm AS pd_code, src_stm_id, snap_dt
    FROM pd
),
accepted AS (
    SELECT * FROM delivered
    WHERE pd_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY pd_id, snap_dt) = 1
),
changed AS (
    SELECT *, [pd_code, src_stm_id] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY pd_id ORDER BY snap_dt)
)
SELECT
    pd_id, pd_code, src_stm_id,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY pd_id ORDER BY snap_dt) AS end_dt
FROM changed
