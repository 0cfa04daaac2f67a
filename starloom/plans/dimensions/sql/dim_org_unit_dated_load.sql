WITH delivered AS (
    SELECT DISTINCT ou_id, org_code AS ou_code, src_stm_id, snap_dt
    FROM ou
),
accepted AS (
    SELECT * FROM delivered
    WHERE ou_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ou_id, snap_dt) = 1
)
SELECT
    ou_id, ou_code, src_stm_id,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY ou_id ORDER BY snap_dt) AS end_dt
FROM accepted
