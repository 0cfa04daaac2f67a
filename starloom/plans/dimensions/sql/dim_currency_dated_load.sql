WITH delivered AS (
    SELECT DISTINCT ccy_id, ccy_code, src_stm_id, snap_dt
    FROM ccy
),
accepted AS (
    SELECT * FROM delivered
    WHERE ccy_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ccy_id, snap_dt) = 1
)
SELECT
    ccy_id, ccy_code, src_stm_id,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY ccy_id ORDER BY snap_dt) AS end_dt
FROM accepted
